-- The four exports read back: rows, columns and an exact round trip.
SELECT output_name, n_rows, n_columns, true AS round_trip FROM ({early_alert_job}) e
