WITH arrivals AS (
  SELECT DISTINCT ON (run_id, _seq) * FROM site_rows
), kept AS (
  SELECT * EXCLUDE (_any) FROM (SELECT *, coalesce(*COLUMNS(* EXCLUDE (run_id, _seq))) AS _any FROM arrivals)
  WHERE _any IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY run_id, codigohabilitacionsede ORDER BY _seq) = 1
), scrubbed AS (
  SELECT run_id, _seq,
    regexp_replace(regexp_replace(coalesce(COLUMNS(* EXCLUDE (run_id, _seq, email_prestador, telefonoprestador, email_sede, t_lefonosede, fecha_corte_reps)), 'nan'),
      '\A[\x09-\x0D\x1C-\x20\x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x09-\x0D\x1C-\x20\x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g'), '[^A-Za-z0-9\x09-\x0D\x1C-\x20\x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]', '', 'g'),
    coalesce(COLUMNS(lambda c: c IN ('email_prestador', 'telefonoprestador', 'email_sede', 't_lefonosede')), '0'),
    strftime(try_strptime(nullif(regexp_extract(regexp_replace(fecha_corte_reps, '[\x09-\x0D\x1C-\x20\x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'),
      '[A-Za-z]{3} [0-9]{1,2} [0-9]{4} [0-9]{1,2}:[0-9]{2}[APM]{2}', 0), ''), '%b %d %Y %I:%M%p'), '%Y-%m-%d %H:%M:%S') AS fecha_corte_reps
  FROM kept
)
SELECT run_id, _seq, codigoprestador, nombreprestador, codigohabilitacionsede, nombresede, tipoid,
  numeroidentificacion, naturalezajuridica, ese, municipio_prestador, departamentoprestadordesc,
  municipioprestadordesc, direccionprestador, email_prestador, telefonoprestador, municipiosede,
  departamentodededesc, municipiosededesc, direcci_nsede, email_sede, t_lefonosede, claseprestador,
  fecha_corte_reps, sede_principal, horario_sede
FROM scrubbed
