-- Outcomes of first and repeat attempts per module.
WITH d AS (SELECT DISTINCT * FROM student_info),
c AS (
  SELECT code_module, CAST(CASE WHEN num_of_prev_attempts > 0 THEN 1 ELSE 0 END AS INTEGER) AS is_repeat_attempt,
         CASE WHEN final_result IN ('Pass', 'Fail', 'Withdrawn', 'Distinction') THEN final_result ELSE 'Unknown' END AS final_result,
         CAST(count(*) AS BIGINT) AS n_enrolments
  FROM d GROUP BY ALL
)
SELECT *, CAST(n_enrolments AS DOUBLE) / sum(n_enrolments) OVER (PARTITION BY code_module, is_repeat_attempt) AS share
FROM c
