-- Per enrolment click volume, active days and resources up to day 30.
SELECT id_student, code_module, code_presentation,
       CAST(sum(sum_click) AS BIGINT) AS early_total_clicks,
       CAST(count(DISTINCT date) AS BIGINT) AS early_active_days,
       CAST(count(DISTINCT id_site) AS BIGINT) AS early_resources_accessed
FROM student_vle
WHERE date <= 30
GROUP BY id_student, code_module, code_presentation
