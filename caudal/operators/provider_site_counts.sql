WITH arrivals AS (
  SELECT DISTINCT ON (run_id, _seq) * FROM site_rows
), kept AS (
  SELECT * EXCLUDE (_any) FROM (SELECT *, coalesce(*COLUMNS(* EXCLUDE (run_id, _seq))) AS _any FROM arrivals)
  WHERE _any IS NOT NULL
), scrubbed AS (
  SELECT run_id, _seq,
    regexp_replace(regexp_replace(coalesce(COLUMNS(* EXCLUDE (run_id, _seq, email_prestador, telefonoprestador, email_sede, t_lefonosede, fecha_corte_reps)), 'nan'),
      '\A[\x09-\x0D\x1C-\x20\x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x09-\x0D\x1C-\x20\x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g'), '[^A-Za-z0-9\x09-\x0D\x1C-\x20\x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]', '', 'g')
  FROM kept
), sites AS (
  SELECT * FROM scrubbed QUALIFY row_number() OVER (PARTITION BY run_id, codigohabilitacionsede ORDER BY _seq) = 1
)
, per_provider AS (
  SELECT run_id, codigoprestador, arg_min(nombreprestador, _seq) AS nombreprestador, count(*) AS sites,
    count(DISTINCT departamentodededesc) AS departments
  FROM sites GROUP BY run_id, codigoprestador
)
SELECT run_id, codigoprestador, nombreprestador, sites, departments,
  sites / sum(sites) OVER (PARTITION BY run_id) AS share,
  CAST(dense_rank() OVER (PARTITION BY run_id ORDER BY sites DESC) AS INTEGER) AS rank
FROM per_provider
