-- Early click features per enrolment at cutoffs 7, 14, 30, 60, 90.
WITH c AS (SELECT unnest([7, 14, 30, 60, 90]) AS cutoff_day)
SELECT v.id_student, v.code_module, v.code_presentation, CAST(c.cutoff_day AS INTEGER) AS cutoff_day,
       CAST(sum(v.sum_click) AS BIGINT) AS total_clicks,
       CAST(count(DISTINCT v.date) AS BIGINT) AS active_days,
       CAST(count(DISTINCT v.id_site) AS BIGINT) AS resources
FROM student_vle v JOIN c ON v.date <= c.cutoff_day
GROUP BY ALL
