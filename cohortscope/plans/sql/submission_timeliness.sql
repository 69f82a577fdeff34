-- Lateness bands per cohort and assessment type.
WITH s AS (
  SELECT a.code_module, a.code_presentation, a.assessment_type,
         CAST(sa.date_submitted AS DOUBLE) - CAST(a.date AS DOUBLE) AS late
  FROM student_assessment sa JOIN assessments a ON sa.id_assessment = a.id_assessment
  WHERE sa.is_banked = 0 AND a.date IS NOT NULL
)
SELECT code_module, code_presentation, assessment_type, CAST(count(*) AS BIGINT) AS n_submissions,
       CAST(count(*) FILTER (WHERE late < 0) AS BIGINT) AS n_early,
       CAST(count(*) FILTER (WHERE late = 0) AS BIGINT) AS n_on_day,
       CAST(count(*) FILTER (WHERE late BETWEEN 1 AND 7) AS BIGINT) AS n_late_1_7,
       CAST(count(*) FILTER (WHERE late > 7) AS BIGINT) AS n_late_over_7,
       avg(late) AS mean_days_late
FROM s GROUP BY ALL
