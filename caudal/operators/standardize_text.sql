WITH arrivals AS (SELECT DISTINCT ON (run_id, _seq) * FROM site_rows),
scrubbed AS (
  SELECT run_id, _seq, email_prestador, telefonoprestador, email_sede, t_lefonosede, fecha_corte_reps,
    regexp_replace(regexp_replace(coalesce(COLUMNS(* EXCLUDE (run_id, _seq, email_prestador, telefonoprestador, email_sede, t_lefonosede, fecha_corte_reps)), 'nan'),
      '\A[\x09-\x0D\x1C-\x20\x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x09-\x0D\x1C-\x20\x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g'), '[^A-Za-z0-9\x09-\x0D\x1C-\x20\x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]', '', 'g')
  FROM arrivals
)
SELECT run_id, _seq, codigoprestador, nombreprestador, codigohabilitacionsede, nombresede, tipoid,
  numeroidentificacion, naturalezajuridica, ese, municipio_prestador, departamentoprestadordesc,
  municipioprestadordesc, direccionprestador, email_prestador, telefonoprestador, municipiosede,
  departamentodededesc, municipiosededesc, direcci_nsede, email_sede, t_lefonosede, claseprestador,
  fecha_corte_reps, sede_principal, horario_sede
FROM scrubbed
