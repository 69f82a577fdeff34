-- Per enrolment and week: clicks, active days, resources.
SELECT id_student, code_module, code_presentation, CAST(trunc((date + 6) / 7) AS BIGINT) AS week_number,
       CAST(sum(sum_click) AS BIGINT) AS clicks,
       CAST(count(DISTINCT date) AS BIGINT) AS active_days,
       CAST(count(DISTINCT id_site) AS BIGINT) AS resources
FROM student_vle GROUP BY ALL
