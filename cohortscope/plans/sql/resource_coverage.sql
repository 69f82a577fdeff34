-- Share of the cohort's listed resources opened by day 30.
WITH e AS (SELECT DISTINCT id_student, code_module, code_presentation, id_site
           FROM student_vle WHERE date <= 30),
u AS (SELECT e.id_student, e.code_module, e.code_presentation,
             count(DISTINCT CASE WHEN v.id_site IS NOT NULL THEN e.id_site END) AS sites_used
      FROM e LEFT JOIN vle v ON e.id_site = v.id_site AND e.code_module = v.code_module
       AND e.code_presentation = v.code_presentation
      GROUP BY ALL),
n AS (SELECT code_module, code_presentation, count(*) AS cohort_sites FROM vle GROUP BY ALL)
SELECT u.id_student, u.code_module, u.code_presentation, CAST(u.sites_used AS BIGINT) AS sites_used,
       CAST(coalesce(n.cohort_sites, 0) AS BIGINT) AS cohort_sites,
       CAST(u.sites_used AS DOUBLE) / nullif(CAST(coalesce(n.cohort_sites, 0) AS DOUBLE), 0) AS coverage
FROM u LEFT JOIN n USING (code_module, code_presentation)
