SELECT * REPLACE (
  coalesce(email_prestador, '0') AS email_prestador, coalesce(telefonoprestador, '0') AS telefonoprestador,
  coalesce(email_sede, '0') AS email_sede, coalesce(t_lefonosede, '0') AS t_lefonosede)
FROM (SELECT DISTINCT ON (run_id, _seq) * FROM site_rows)
