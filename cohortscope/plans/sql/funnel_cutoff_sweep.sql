-- Gated active and submitted counts per cohort at several cutoffs.
WITH c AS (SELECT unnest([7, 14, 30, 60, 90]) AS cutoff_day),
fc AS (SELECT code_module, code_presentation, id_student, min(date) AS d FROM student_vle GROUP BY ALL),
fs AS (SELECT a.code_module, a.code_presentation, sa.id_student, min(sa.date_submitted) AS d
       FROM student_assessment sa JOIN assessments a ON sa.id_assessment = a.id_assessment
       WHERE sa.is_banked = 0 GROUP BY ALL)
SELECT r.code_module, r.code_presentation, CAST(c.cutoff_day AS INTEGER) AS cutoff_day,
       CAST(count(*) AS BIGINT) AS n_registered,
       CAST(count(*) FILTER (WHERE fc.d <= c.cutoff_day) AS BIGINT) AS n_active,
       CAST(count(*) FILTER (WHERE fc.d <= c.cutoff_day AND fs.d <= c.cutoff_day) AS BIGINT) AS n_submitted
FROM student_registration r CROSS JOIN c
LEFT JOIN fc ON r.code_module = fc.code_module AND r.code_presentation = fc.code_presentation AND r.id_student = fc.id_student
LEFT JOIN fs ON r.code_module = fs.code_module AND r.code_presentation = fs.code_presentation AND r.id_student = fs.id_student
GROUP BY ALL
