-- Missing values in four key columns of the risk export.
SELECT CAST(count(*) FILTER (WHERE early_total_clicks IS NULL) AS BIGINT) AS null_early_total_clicks,
       CAST(count(*) FILTER (WHERE early_avg_score IS NULL) AS BIGINT) AS null_early_avg_score,
       CAST(count(*) FILTER (WHERE imd_rank IS NULL) AS BIGINT) AS null_imd_rank,
       CAST(count(*) FILTER (WHERE risk_score_total IS NULL) AS BIGINT) AS null_risk_score_total
FROM ({student_risk}) r
