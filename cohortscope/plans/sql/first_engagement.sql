-- First and last click day and first submission day per enrolment.
WITH k AS (SELECT DISTINCT id_student, code_module, code_presentation FROM student_info),
c AS (SELECT id_student, code_module, code_presentation, min(date) AS f, max(date) AS l
      FROM student_vle GROUP BY ALL),
s AS (SELECT sa.id_student, a.code_module, a.code_presentation, min(sa.date_submitted) AS fs
      FROM student_assessment sa JOIN assessments a ON sa.id_assessment = a.id_assessment
      GROUP BY ALL)
SELECT k.id_student, k.code_module, k.code_presentation, c.f AS first_click_day,
       c.l AS last_click_day, s.fs AS first_submission_day,
       CAST(c.l AS DOUBLE) / nullif(CAST(co.module_presentation_length AS DOUBLE), 0) AS reach
FROM k
LEFT JOIN c USING (id_student, code_module, code_presentation)
LEFT JOIN s USING (id_student, code_module, code_presentation)
LEFT JOIN courses co USING (code_module, code_presentation)
