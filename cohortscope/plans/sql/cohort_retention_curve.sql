-- Per cohort and week 0-39: enrolments, active in the week, still engaged (last click week at
-- or after the week), and both as shares of the cohort's enrolments.
WITH k AS (SELECT DISTINCT id_student, code_module, code_presentation FROM student_info),
w AS (SELECT v.id_student, v.code_module, v.code_presentation,
             CAST(CASE WHEN date + 6 >= 0 THEN floor((date + 6) / 7)
                       ELSE -floor(-(date + 6) / 7) END AS BIGINT) AS week_number
      FROM student_vle v SEMI JOIN k USING (id_student, code_module, code_presentation)),
e AS (SELECT id_student, code_module, code_presentation, max(week_number) AS last_week
      FROM w GROUP BY ALL),
n AS (SELECT code_module, code_presentation, count(*) AS n_enrolments FROM k GROUP BY ALL),
g AS (SELECT n.*, CAST(s.week_number AS BIGINT) AS week_number
      FROM n, range(0, 40) s(week_number)),
a AS (SELECT code_module, code_presentation, week_number, count(*) AS n_active
      FROM (SELECT DISTINCT * FROM w) GROUP BY ALL)
SELECT g.code_module, g.code_presentation, g.week_number, g.n_enrolments,
       CAST(coalesce(a.n_active, 0) AS BIGINT) AS n_active,
       CAST((SELECT count(*) FROM e WHERE e.code_module = g.code_module
              AND e.code_presentation = g.code_presentation
              AND e.last_week >= g.week_number) AS BIGINT) AS n_retained,
       coalesce(a.n_active, 0) / g.n_enrolments AS active_share,
       (SELECT count(*) FROM e WHERE e.code_module = g.code_module
         AND e.code_presentation = g.code_presentation
         AND e.last_week >= g.week_number) / g.n_enrolments AS retained_share
FROM g LEFT JOIN a USING (code_module, code_presentation, week_number)
