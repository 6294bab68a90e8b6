WITH arrivals AS (
  SELECT DISTINCT ON (run_id, _seq) * FROM site_rows
), flagged AS (
  SELECT run_id, code, _any IS NULL AS blank FROM (
    SELECT run_id, codigohabilitacionsede AS code, coalesce(*COLUMNS(* EXCLUDE (run_id, _seq))) AS _any FROM arrivals
  )
)
SELECT run_id, count(*) AS arrivals, count(*) FILTER (WHERE blank) AS blank_rows,
  count(DISTINCT coalesce(code, chr(0))) FILTER (WHERE NOT blank) AS distinct_codes,
  count(*) FILTER (WHERE NOT blank) - count(DISTINCT coalesce(code, chr(0))) FILTER (WHERE NOT blank) AS duplicates
FROM flagged GROUP BY run_id
