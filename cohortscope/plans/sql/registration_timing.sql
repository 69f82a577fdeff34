-- Registration timing and completion per cohort over base_students rows.
SELECT code_module, code_presentation, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE date_registration IS NULL) AS BIGINT) AS n_no_registration_day,
       quantile_cont(CAST(date_registration AS DOUBLE), 0.5) AS median_registration_day,
       CAST(count(*) FILTER (WHERE date_registration > 0) AS BIGINT) AS n_late_registration,
       avg(CASE WHEN date_registration > 0 THEN CAST(did_not_complete AS DOUBLE) END) AS did_not_complete_rate_late,
       avg(CASE WHEN date_registration <= 0 THEN CAST(did_not_complete AS DOUBLE) END) AS did_not_complete_rate_on_time
FROM ({base_students}) b GROUP BY ALL
