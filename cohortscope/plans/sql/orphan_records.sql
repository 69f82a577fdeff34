-- Fact rows whose parent enrolment, assessment or resource is missing.
WITH k AS (SELECT DISTINCT code_module, code_presentation, id_student FROM student_info),
rk AS (SELECT DISTINCT code_module, code_presentation, id_student FROM student_registration)
SELECT 'student_registration' AS table_name, 'enrolment' AS parent,
       CAST(count(*) FILTER (WHERE k.id_student IS NULL) AS BIGINT) AS n_orphans, CAST(count(*) AS BIGINT) AS n_rows
FROM student_registration r LEFT JOIN k USING (code_module, code_presentation, id_student)
UNION ALL
SELECT 'student_vle', 'enrolment', CAST(count(*) FILTER (WHERE k.id_student IS NULL) AS BIGINT), CAST(count(*) AS BIGINT)
FROM student_vle v LEFT JOIN k USING (code_module, code_presentation, id_student)
UNION ALL
SELECT 'student_vle', 'resource', CAST(count(*) FILTER (WHERE s.id_site IS NULL) AS BIGINT), CAST(count(*) AS BIGINT)
FROM student_vle v LEFT JOIN (SELECT DISTINCT id_site FROM vle) s ON v.id_site = s.id_site
UNION ALL
SELECT 'student_assessment', 'assessment', CAST(count(*) FILTER (WHERE a.id_assessment IS NULL) AS BIGINT), CAST(count(*) AS BIGINT)
FROM student_assessment sa LEFT JOIN (SELECT DISTINCT id_assessment FROM assessments) a ON sa.id_assessment = a.id_assessment
UNION ALL
SELECT 'student_assessment', 'enrolment',
       CAST(count(*) FILTER (WHERE a.id_assessment IS NOT NULL AND k.id_student IS NULL) AS BIGINT), CAST(count(*) AS BIGINT)
FROM student_assessment sa LEFT JOIN assessments a ON sa.id_assessment = a.id_assessment
LEFT JOIN k ON k.code_module = a.code_module AND k.code_presentation = a.code_presentation AND k.id_student = sa.id_student
UNION ALL
SELECT 'student_info', 'registration', CAST(count(*) FILTER (WHERE rk.id_student IS NULL) AS BIGINT), CAST(count(*) AS BIGINT)
FROM student_info i LEFT JOIN rk USING (code_module, code_presentation, id_student)
