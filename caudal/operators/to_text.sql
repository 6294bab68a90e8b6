SELECT run_id, _seq, nombresede AS nombresede_raw, coalesce(nombresede, 'nan') AS nombresede_text
FROM (SELECT DISTINCT ON (run_id, _seq) run_id, _seq, nombresede FROM site_rows)
