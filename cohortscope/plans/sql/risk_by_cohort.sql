-- Tier mix, mean score and non-completion per cohort.
SELECT code_module, code_presentation, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE risk_tier = 'Low') AS BIGINT) AS n_low,
       CAST(count(*) FILTER (WHERE risk_tier = 'Medium') AS BIGINT) AS n_medium,
       CAST(count(*) FILTER (WHERE risk_tier = 'High') AS BIGINT) AS n_high,
       avg(risk_score_total) AS mean_score,
       avg(did_not_complete) AS did_not_complete_rate
FROM ({student_risk}) r GROUP BY code_module, code_presentation
