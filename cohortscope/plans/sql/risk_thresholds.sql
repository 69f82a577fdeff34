-- Exact interpolated 0.33 and 0.66 quantiles of the total risk score.
SELECT CAST(count(risk_score_total) AS BIGINT) AS n_scores,
       quantile_cont(risk_score_total, 0.33) AS p33,
       quantile_cont(risk_score_total, 0.66) AS p66
FROM ({student_risk}) r
