-- Weekly cohort clicks with and without the enrolment holding the most rows.
WITH top AS (
  SELECT id_student, code_module, code_presentation FROM student_vle
  GROUP BY ALL ORDER BY count(*) DESC, id_student, code_module, code_presentation LIMIT 1
)
SELECT v.code_module, v.code_presentation, CAST(trunc((v.date + 6) / 7) AS BIGINT) AS week_number,
       CAST(sum(v.sum_click) AS BIGINT) AS total_clicks,
       CAST(sum(CASE WHEN v.id_student = t.id_student AND v.code_module = t.code_module
                      AND v.code_presentation = t.code_presentation THEN 0 ELSE v.sum_click END)
            AS BIGINT) AS clicks_without_top,
       1 - CAST(sum(CASE WHEN v.id_student = t.id_student AND v.code_module = t.code_module
                      AND v.code_presentation = t.code_presentation THEN 0 ELSE v.sum_click END) AS DOUBLE)
           / nullif(CAST(sum(v.sum_click) AS DOUBLE), 0) AS top_share
FROM student_vle v CROSS JOIN top t
GROUP BY ALL
