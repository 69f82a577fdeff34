-- The ten most-clicked resources per cohort.
WITH s AS (
  SELECT code_module, code_presentation, id_site, CAST(sum(sum_click) AS BIGINT) AS total_clicks,
         CAST(count(DISTINCT id_student) AS BIGINT) AS students
  FROM student_vle GROUP BY ALL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY code_module, code_presentation
                               ORDER BY total_clicks DESC, id_site) AS rn
  FROM s
)
SELECT r.code_module, r.code_presentation, CAST(rn AS INTEGER) AS rank, r.id_site,
       v.activity_type, total_clicks, students
FROM r LEFT JOIN vle v ON r.id_site = v.id_site
WHERE rn <= 10
