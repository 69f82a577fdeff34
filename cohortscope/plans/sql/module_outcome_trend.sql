-- Pass share per presentation and change from the previous one.
WITH d AS (SELECT DISTINCT * FROM student_info),
c AS (SELECT code_module, code_presentation, CAST(count(*) AS BIGINT) AS n_enrolments,
             avg(CASE WHEN final_result IN ('Pass', 'Distinction') THEN 1.0 ELSE 0.0 END)::DOUBLE AS pass_share
      FROM d GROUP BY ALL)
SELECT *, pass_share - lag(pass_share) OVER (PARTITION BY code_module ORDER BY code_presentation) AS change
FROM c
