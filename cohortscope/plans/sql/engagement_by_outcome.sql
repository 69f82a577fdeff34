-- Early engagement and score by cohort and cleaned outcome.
SELECT code_module, code_presentation, final_result, CAST(count(*) AS BIGINT) AS n_rows,
       avg(early_total_clicks) AS mean_early_clicks, avg(early_avg_score) AS mean_early_score,
       avg(CASE WHEN has_early_assessment = 0 THEN 1.0 ELSE 0.0 END) AS share_no_early_assessment,
       avg(risk_score_total) AS mean_risk_score
FROM ({student_risk}) r GROUP BY code_module, code_presentation, final_result
