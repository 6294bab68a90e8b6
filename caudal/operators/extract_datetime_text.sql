SELECT run_id, _seq, fecha_corte_reps AS cut_off_raw, nullif(regexp_extract(regexp_replace(fecha_corte_reps, '[\x09-\x0D\x1C-\x20\x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), '[A-Za-z]{3} [0-9]{1,2} [0-9]{4} [0-9]{1,2}:[0-9]{2}[APM]{2}', 0), '') AS cut_off_text
FROM (SELECT DISTINCT ON (run_id, _seq) run_id, _seq, fecha_corte_reps FROM site_rows)
