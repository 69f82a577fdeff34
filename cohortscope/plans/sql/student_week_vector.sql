-- Per enrolment weekly clicks for weeks -3 to 39.
WITH k AS (SELECT DISTINCT id_student, code_module, code_presentation FROM student_info),
w AS (SELECT unnest(range(-3, 40)) AS wk),
c AS (
  SELECT id_student, code_module, code_presentation, CAST(trunc((date + 6) / 7) AS BIGINT) AS wk,
         sum(sum_click) AS clicks
  FROM student_vle GROUP BY ALL
), grid AS (
  SELECT k.id_student, k.code_module, k.code_presentation, w.wk,
         CAST(coalesce(c.clicks, 0) AS BIGINT) AS clicks
  FROM k CROSS JOIN w
  LEFT JOIN c ON k.id_student = c.id_student AND k.code_module = c.code_module
   AND k.code_presentation = c.code_presentation AND w.wk = c.wk
)
SELECT id_student, code_module, code_presentation,
       list(clicks ORDER BY wk) AS weekly_clicks, CAST(sum(clicks) AS BIGINT) AS total_clicks
FROM grid GROUP BY ALL
