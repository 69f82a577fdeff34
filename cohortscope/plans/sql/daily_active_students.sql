-- Per cohort and day: active students, rows, clicks.
SELECT code_module, code_presentation, date,
       CAST(count(DISTINCT id_student) AS BIGINT) AS active_students,
       CAST(count(*) AS BIGINT) AS click_rows,
       CAST(sum(sum_click) AS BIGINT) AS total_clicks
FROM student_vle GROUP BY ALL
