-- One dashboard row per course run.
WITH n AS (SELECT code_module, code_presentation, count(*) AS n_enrolments
           FROM (SELECT DISTINCT code_module, code_presentation, id_student FROM student_info) GROUP BY ALL),
f AS (SELECT code_module, code_presentation, n_registered, n_passed FROM ({funnel_summary}) x),
r AS (SELECT code_module, code_presentation,
             avg(CASE WHEN risk_tier = 'High' THEN 1.0 ELSE 0.0 END)::DOUBLE AS high_risk_share
      FROM ({student_risk}) y GROUP BY ALL),
c AS (SELECT code_module, code_presentation, sum(sum_click) AS total_clicks FROM student_vle GROUP BY ALL)
SELECT co.code_module, co.code_presentation, co.module_presentation_length,
       CAST(coalesce(n.n_enrolments, 0) AS BIGINT) AS n_enrolments,
       CAST(coalesce(f.n_registered, 0) AS BIGINT) AS n_registered,
       CAST(coalesce(f.n_passed, 0) AS BIGINT) AS n_passed,
       r.high_risk_share,
       CAST(coalesce(c.total_clicks, 0) AS BIGINT) AS total_clicks,
       CAST(coalesce(c.total_clicks, 0) AS DOUBLE) / nullif(coalesce(n.n_enrolments, 0), 0) AS clicks_per_enrolment
FROM courses co
LEFT JOIN n USING (code_module, code_presentation)
LEFT JOIN f USING (code_module, code_presentation)
LEFT JOIN r USING (code_module, code_presentation)
LEFT JOIN c USING (code_module, code_presentation)
