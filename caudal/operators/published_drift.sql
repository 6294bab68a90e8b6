WITH arrivals AS (
  SELECT DISTINCT ON (run_id, _seq) * FROM site_rows
), kept AS (
  SELECT * EXCLUDE (_any) FROM (SELECT *, coalesce(*COLUMNS(* EXCLUDE (run_id, _seq))) AS _any FROM arrivals)
  WHERE _any IS NOT NULL
), scrubbed AS (
  SELECT run_id, _seq,
    regexp_replace(regexp_replace(coalesce(COLUMNS(* EXCLUDE (run_id, _seq, email_prestador, telefonoprestador, email_sede, t_lefonosede, fecha_corte_reps)), 'nan'),
      '\A[\x09-\x0D\x1C-\x20\x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x09-\x0D\x1C-\x20\x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g'), '[^A-Za-z0-9\x09-\x0D\x1C-\x20\x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]', '', 'g')
,
    coalesce(COLUMNS(lambda c: c IN ('email_prestador', 'telefonoprestador', 'email_sede', 't_lefonosede')), '0')
  FROM kept
), sites AS (
  SELECT * FROM scrubbed QUALIFY row_number() OVER (PARTITION BY run_id, codigohabilitacionsede ORDER BY _seq) = 1
)
, run AS (
  SELECT * FROM sites WHERE run_id = (SELECT max(run_id) FROM site_rows)
), pub AS (
  SELECT p.codigohabilitacionsede, count(*) AS n, bool_or(r.codigohabilitacionsede IS NOT NULL AND NOT (p.codigoprestador IS NOT DISTINCT FROM r.codigoprestador AND p.nombreprestador IS NOT DISTINCT FROM r.nombreprestador AND p.nombresede IS NOT DISTINCT FROM r.nombresede AND p.tipoid IS NOT DISTINCT FROM r.tipoid AND p.numeroidentificacion IS NOT DISTINCT FROM r.numeroidentificacion AND p.naturalezajuridica IS NOT DISTINCT FROM r.naturalezajuridica AND p.ese IS NOT DISTINCT FROM r.ese AND p.municipio_prestador IS NOT DISTINCT FROM r.municipio_prestador AND p.departamentoprestadordesc IS NOT DISTINCT FROM r.departamentoprestadordesc AND p.municipioprestadordesc IS NOT DISTINCT FROM r.municipioprestadordesc AND p.direccionprestador IS NOT DISTINCT FROM r.direccionprestador AND p.email_prestador IS NOT DISTINCT FROM r.email_prestador AND p.telefonoprestador IS NOT DISTINCT FROM r.telefonoprestador AND p.municipiosede IS NOT DISTINCT FROM r.municipiosede AND p.departamentodededesc IS NOT DISTINCT FROM r.departamentodededesc AND p.municipiosededesc IS NOT DISTINCT FROM r.municipiosededesc AND p.direcci_nsede IS NOT DISTINCT FROM r.direcci_nsede AND p.email_sede IS NOT DISTINCT FROM r.email_sede AND p.t_lefonosede IS NOT DISTINCT FROM r.t_lefonosede AND p.claseprestador IS NOT DISTINCT FROM r.claseprestador)) AS differs,
    bool_or(r.codigohabilitacionsede IS NOT NULL) AS in_run
  FROM published_sites p LEFT JOIN run r ON p.codigohabilitacionsede = r.codigohabilitacionsede
  GROUP BY p.codigohabilitacionsede
)
SELECT codigohabilitacionsede,
  CASE WHEN NOT in_run THEN 'published_only' WHEN differs THEN 'differs' ELSE 'same' END AS status, n AS published_rows
FROM pub
UNION ALL
SELECT codigohabilitacionsede, 'run_only', 0 FROM run
WHERE codigohabilitacionsede NOT IN (SELECT codigohabilitacionsede FROM published_sites)
