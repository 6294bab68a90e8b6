SELECT * EXCLUDE (_any) FROM (
  SELECT *, coalesce(*COLUMNS(* EXCLUDE (run_id, _seq))) AS _any
  FROM (SELECT DISTINCT ON (run_id, _seq) * FROM site_rows)
) WHERE _any IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY run_id, codigohabilitacionsede ORDER BY _seq) = 1
