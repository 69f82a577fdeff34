-- Rows and declared column counts of the seven inputs.
SELECT 'courses' AS table_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(3 AS INTEGER) AS n_columns FROM courses
UNION ALL SELECT 'assessments', count(*), 6 FROM assessments
UNION ALL SELECT 'vle', count(*), 6 FROM vle
UNION ALL SELECT 'student_info', count(*), 12 FROM student_info
UNION ALL SELECT 'student_registration', count(*), 5 FROM student_registration
UNION ALL SELECT 'student_assessment', count(*), 5 FROM student_assessment
UNION ALL SELECT 'student_vle', count(*), 6 FROM student_vle
