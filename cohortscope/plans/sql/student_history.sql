-- Per student enrolments in presentation order with cleaned results.
WITH d AS (SELECT DISTINCT id_student, code_presentation, code_module,
                  CASE WHEN final_result IN ('Pass', 'Fail', 'Withdrawn', 'Distinction') THEN final_result ELSE 'Unknown' END AS r
           FROM student_info)
SELECT id_student, CAST(count(DISTINCT (code_module, code_presentation)) AS BIGINT) AS n_enrolments,
       list(code_module ORDER BY code_presentation, code_module, r) AS modules,
       list(r ORDER BY code_presentation, code_module, r) AS results,
       CAST(max(CASE WHEN r IN ('Pass', 'Distinction') THEN 1 ELSE 0 END) AS INTEGER) AS ever_completed
FROM d GROUP BY id_student
