-- Mean of each risk component per tier.
SELECT risk_tier, CAST(count(*) AS BIGINT) AS n_rows,
       avg(risk_vle) AS mean_risk_vle, avg(risk_assess) AS mean_risk_assess,
       avg(risk_timeliness) AS mean_risk_timeliness, avg(risk_repeat) AS mean_risk_repeat,
       avg(risk_imd) AS mean_risk_imd, avg(risk_reg) AS mean_risk_reg,
       avg(risk_score_total) AS mean_risk_score_total
FROM ({student_risk}) r GROUP BY risk_tier
