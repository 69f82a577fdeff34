-- Non-completion rate per tier, 3 places half to even, in tier-name order.
SELECT risk_tier, CAST(count(*) AS BIGINT) AS students,
       round_even(avg(did_not_complete) * 1000, 0) / 1000 AS did_not_complete_rate
FROM ({student_risk}) r GROUP BY risk_tier ORDER BY risk_tier
