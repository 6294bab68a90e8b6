WITH arrivals AS (
  SELECT DISTINCT ON (run_id, _seq) * FROM site_rows
), kept AS (
  SELECT * EXCLUDE (_any) FROM (SELECT *, coalesce(*COLUMNS(* EXCLUDE (run_id, _seq))) AS _any FROM arrivals)
  WHERE _any IS NOT NULL
), cuts AS (
  SELECT run_id, _seq, codigohabilitacionsede, fecha_corte_reps AS raw_cut_off,
    strftime(try_strptime(nullif(regexp_extract(regexp_replace(fecha_corte_reps, '[\x09-\x0D\x1C-\x20\x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'),
      '[A-Za-z]{3} [0-9]{1,2} [0-9]{4} [0-9]{1,2}:[0-9]{2}[APM]{2}', 0), ''), '%b %d %Y %I:%M%p'), '%Y-%m-%d %H:%M:%S') AS cut_off
  FROM kept
), run_cut AS (
  SELECT run_id, arg_max(d, (n, d)) AS run_cut_off FROM (
    SELECT run_id, CAST(cut_off AS DATE) AS d, count(*) AS n FROM cuts WHERE cut_off IS NOT NULL GROUP BY ALL
  ) GROUP BY run_id
)
SELECT run_id, _seq, codigohabilitacionsede, cut_off, run_cut_off,
  CAST(date_diff('day', CAST(cut_off AS DATE), run_cut_off) AS INTEGER) AS days_behind
FROM cuts JOIN run_cut USING (run_id)
WHERE date_diff('day', CAST(cut_off AS DATE), run_cut_off) > 31
