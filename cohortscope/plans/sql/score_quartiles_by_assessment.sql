-- Exact interpolated score quartiles per assessment.
SELECT id_assessment, CAST(count(*) AS BIGINT) AS n_scores, min(score) AS min_score,
       quantile_cont(score, 0.25) AS q1, quantile_cont(score, 0.5) AS median,
       quantile_cont(score, 0.75) AS q3, max(score) AS max_score
FROM student_assessment WHERE is_banked = 0 AND score IS NOT NULL
  AND id_assessment IN (SELECT id_assessment FROM assessments)
GROUP BY id_assessment
