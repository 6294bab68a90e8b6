SELECT run_id, _seq, nombreprestador AS nombreprestador_raw,
  regexp_replace(nombreprestador, '[^A-Za-z0-9\x09-\x0D\x1C-\x20\x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]', '', 'g') AS nombreprestador_clean
FROM (SELECT DISTINCT ON (run_id, _seq) run_id, _seq, nombreprestador FROM site_rows)
