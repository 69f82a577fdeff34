-- Distribution of the total risk score, statistics rounded half to even to 2 places.
SELECT CAST(count(risk_score_total) AS BIGINT) AS n,
       round_even(avg(risk_score_total) * 100, 0) / 100 AS mean,
       round_even(stddev_samp(risk_score_total) * 100, 0) / 100 AS std,
       round_even(min(risk_score_total) * 100, 0) / 100 AS min,
       round_even(quantile_cont(risk_score_total, 0.25) * 100, 0) / 100 AS p25,
       round_even(quantile_cont(risk_score_total, 0.5) * 100, 0) / 100 AS p50,
       round_even(quantile_cont(risk_score_total, 0.75) * 100, 0) / 100 AS p75,
       round_even(max(risk_score_total) * 100, 0) / 100 AS max
FROM ({student_risk}) r
