WITH msgs AS (
  SELECT id, unnest(string_split(errores, '; ')) AS message, generate_subscripts(string_split(errores, '; '), 1) AS step
  FROM etl_log
)
SELECT id, CAST(step AS INTEGER) AS step, message,
  CAST(nullif(regexp_extract(message, 'null cells: ([0-9]+)', 1), '') AS BIGINT) AS null_cells,
  CAST(nullif(regexp_extract(message, 'blank rows dropped: ([0-9]+)', 1), '') AS BIGINT) AS blank_rows,
  CAST(nullif(regexp_extract(message, 'duplicates dropped: ([0-9]+)', 1), '') AS BIGINT) AS duplicates,
  CASE WHEN starts_with(message, 'date column ') THEN
    CASE WHEN starts_with(message, 'date column standardized') THEN 'standardized' ELSE 'failed' END END AS date_status
FROM msgs
