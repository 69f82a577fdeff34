-- Runs of at least 14 days without a click row within days 0 to 30, per enrolment.
WITH k AS (SELECT DISTINCT id_student, code_module, code_presentation FROM student_info),
d AS (SELECT DISTINCT v.id_student, v.code_module, v.code_presentation, v.date
      FROM student_vle v SEMI JOIN k USING (id_student, code_module, code_presentation)
      WHERE v.date BETWEEN 0 AND 30),
b AS (SELECT * FROM d
      UNION ALL SELECT id_student, code_module, code_presentation, -1 FROM k
      UNION ALL SELECT id_student, code_module, code_presentation, 31 FROM k),
g AS (SELECT *, lead(date) OVER (PARTITION BY id_student, code_module, code_presentation
                                 ORDER BY date) AS next_day FROM b)
SELECT id_student, code_module, code_presentation, CAST(date + 1 AS BIGINT) AS gap_start,
       CAST(date + 14 AS BIGINT) AS alert_day,
       CAST(CASE WHEN date >= 0 THEN date END AS BIGINT) AS last_active_day
FROM g WHERE next_day - date - 1 >= 14
