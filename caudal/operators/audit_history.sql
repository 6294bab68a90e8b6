SELECT id, fecha_inicio,
  (epoch_us(fecha_fin) - epoch_us(fecha_inicio)) / 1e6 AS duration_s,
  registros_leidos,
  registros_insertados - registros_leidos AS clean_rows,
  coalesce(id - lag(id) OVER (ORDER BY id) - 1, 0) AS gap_before,
  CAST(floor((epoch_us(fecha_inicio) - epoch_us(lag(fecha_inicio) OVER (ORDER BY id))) / 86400000000) AS INTEGER) AS days_since_prev,
  coalesce(contains(errores, 'date column standardized'), false) AS date_ok
FROM etl_log
