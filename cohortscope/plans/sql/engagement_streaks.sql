-- Longest run of consecutive active days per enrolment.
WITH d AS (SELECT DISTINCT id_student, code_module, code_presentation, date FROM student_vle),
g AS (
  SELECT *, date - row_number() OVER (PARTITION BY id_student, code_module, code_presentation
                                      ORDER BY date) AS island
  FROM d
), runs AS (
  SELECT id_student, code_module, code_presentation, count(*) AS len, min(date) AS start
  FROM g GROUP BY id_student, code_module, code_presentation, island
)
SELECT id_student, code_module, code_presentation, CAST(sum(len) AS BIGINT) AS active_days,
       CAST(max(len) AS BIGINT) AS longest_streak,
       CAST(arg_min(start, -len * 1000000 + start) AS BIGINT) AS streak_start,
       CAST(count(*) AS BIGINT) AS n_streaks
FROM runs GROUP BY ALL
