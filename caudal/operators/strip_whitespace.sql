SELECT run_id, _seq, direcci_nsede AS direcci_nsede_raw,
  regexp_replace(direcci_nsede, '\A[\x09-\x0D\x1C-\x20\x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x09-\x0D\x1C-\x20\x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g') AS direcci_nsede_stripped
FROM (SELECT DISTINCT ON (run_id, _seq) run_id, _seq, direcci_nsede FROM site_rows)
