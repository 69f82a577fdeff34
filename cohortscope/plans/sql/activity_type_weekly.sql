-- Weekly rows, clicks and students per cohort and resource kind.
SELECT v.code_module, v.code_presentation, CAST(trunc((v.date + 6) / 7) AS BIGINT) AS week_number,
       r.activity_type, CAST(count(*) AS BIGINT) AS click_rows,
       CAST(sum(v.sum_click) AS BIGINT) AS total_clicks,
       CAST(count(DISTINCT v.id_student) AS BIGINT) AS active_students
FROM student_vle v JOIN vle r ON v.id_site = r.id_site
GROUP BY ALL
