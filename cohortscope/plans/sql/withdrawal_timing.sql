-- Unregistrations per cohort and week with running totals.
WITH n AS (SELECT code_module, code_presentation, count(*) AS n_reg FROM student_registration GROUP BY ALL),
w AS (SELECT code_module, code_presentation, CAST(trunc((date_unregistration + 6) / 7) AS BIGINT) AS week_number,
             CAST(count(*) AS BIGINT) AS n_unregistered
      FROM student_registration WHERE date_unregistration IS NOT NULL GROUP BY ALL)
SELECT w.code_module, w.code_presentation, week_number, n_unregistered,
       CAST(n_unregistered AS DOUBLE) / n.n_reg AS share_of_registered,
       CAST(sum(n_unregistered) OVER (PARTITION BY w.code_module, w.code_presentation ORDER BY week_number) AS BIGINT) AS cumulative_unregistered
FROM w JOIN n USING (code_module, code_presentation)
