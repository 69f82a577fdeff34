-- Days since last activity as of day 30 per enrolment.
WITH k AS (SELECT DISTINCT id_student, code_module, code_presentation FROM student_info),
l AS (SELECT id_student, code_module, code_presentation, max(date) AS last_active_day
      FROM student_vle WHERE date <= 30 GROUP BY ALL)
SELECT k.id_student, k.code_module, k.code_presentation, l.last_active_day,
       30 - l.last_active_day AS days_inactive,
       CAST(CASE WHEN l.last_active_day IS NULL OR 30 - l.last_active_day >= 14 THEN 1 ELSE 0 END
            AS INTEGER) AS inactive_flag
FROM k LEFT JOIN l USING (id_student, code_module, code_presentation)
