-- Students by number of enrolments and their non-completion share.
WITH k AS (SELECT DISTINCT id_student, code_module, code_presentation,
                  CASE WHEN final_result IN ('Withdrawn', 'Fail') THEN 1 ELSE 0 END AS dnc
           FROM student_info),
s AS (SELECT id_student, count(*) AS n, sum(dnc) AS d FROM k GROUP BY id_student)
SELECT CAST(n AS BIGINT) AS n_enrolments, CAST(count(*) AS BIGINT) AS n_students,
       CAST(sum(d) AS DOUBLE) / sum(n) AS did_not_complete_rate
FROM s GROUP BY n
