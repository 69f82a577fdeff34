-- Early clicks per enrolment as a percent rank within the cohort.
WITH k AS (SELECT DISTINCT id_student, code_module, code_presentation FROM student_info),
c AS (SELECT id_student, code_module, code_presentation, sum(sum_click) AS x
      FROM student_vle WHERE date <= 30 GROUP BY ALL),
j AS (SELECT k.*, CAST(coalesce(c.x, 0) AS BIGINT) AS early_total_clicks
      FROM k LEFT JOIN c USING (id_student, code_module, code_presentation))
SELECT id_student, code_module, code_presentation, early_total_clicks,
       CASE WHEN count(*) OVER (PARTITION BY code_module, code_presentation) <= 1 THEN 0.0
            ELSE CAST(rank() OVER (PARTITION BY code_module, code_presentation
                                   ORDER BY early_total_clicks) - 1 AS DOUBLE)
                 / (count(*) OVER (PARTITION BY code_module, code_presentation) - 1) END AS pct_rank
FROM j
