-- Observed non-completion per ten-point band of the total score.
WITH b AS (
  SELECT CAST(least(floor(risk_score_total / 10), 9) AS INTEGER) AS band, did_not_complete
  FROM ({student_risk}) r
)
SELECT band, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(sum(did_not_complete) AS BIGINT) AS n_did_not_complete,
       CAST(sum(did_not_complete) AS DOUBLE) / count(*) AS did_not_complete_rate,
       CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM b) AS share_of_rows
FROM b GROUP BY band
