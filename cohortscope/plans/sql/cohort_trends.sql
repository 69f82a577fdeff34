-- Weekly engagement per cohort and raw canonical outcome, mean per click record.
WITH pairs AS (
  SELECT v.code_module, v.code_presentation, v.id_student, v.sum_click,
         CAST(trunc((v.date + 6) / 7) AS BIGINT) AS week_number, i.final_result
  FROM student_vle v
  JOIN student_info i ON v.code_module = i.code_module
   AND v.code_presentation = i.code_presentation AND v.id_student = i.id_student
  WHERE i.final_result IN ('Pass', 'Distinction', 'Fail', 'Withdrawn')
)
SELECT code_module, code_presentation, week_number, final_result,
       CAST(count(DISTINCT id_student) AS BIGINT) AS active_students,
       CAST(sum(sum_click) AS BIGINT) AS total_clicks,
       avg(sum_click) AS avg_clicks_per_student
FROM pairs
GROUP BY code_module, code_presentation, week_number, final_result
