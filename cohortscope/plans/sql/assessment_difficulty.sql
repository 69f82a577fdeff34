-- Per assessment unbanked submissions, mean score, fail and late rates.
WITH s AS (SELECT * FROM student_assessment WHERE is_banked = 0)
SELECT a.code_module, a.code_presentation, a.id_assessment, a.assessment_type,
       CAST(count(s.id_assessment) AS BIGINT) AS n_submissions,
       CAST(count(s.score) AS BIGINT) AS n_scored,
       avg(s.score) AS mean_score,
       CAST(count(*) FILTER (WHERE s.score < 40) AS DOUBLE) / nullif(count(s.score), 0) AS fail_rate,
       CASE WHEN a.date IS NOT NULL THEN
         CAST(count(*) FILTER (WHERE s.date_submitted > a.date) AS DOUBLE)
         / nullif(count(s.id_assessment), 0) END AS late_rate
FROM assessments a LEFT JOIN s ON a.id_assessment = s.id_assessment
GROUP BY a.code_module, a.code_presentation, a.id_assessment, a.assessment_type, a.date
