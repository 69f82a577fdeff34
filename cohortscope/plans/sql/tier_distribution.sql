-- Rows per risk tier, largest first.
SELECT risk_tier, CAST(count(*) AS BIGINT) AS n_rows
FROM ({student_risk}) r GROUP BY risk_tier ORDER BY n_rows DESC
