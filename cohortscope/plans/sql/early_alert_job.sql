-- Rows and columns of the four exports the batch run writes.
SELECT 'student_risk' AS output_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(38 AS INTEGER) AS n_columns FROM ({student_risk}) a
UNION ALL SELECT 'funnel_summary', count(*), 13 FROM ({funnel_summary}) b
UNION ALL SELECT 'cohort_trends', count(*), 7 FROM ({cohort_trends}) c
UNION ALL SELECT 'assessment_summary', count(*), 8 FROM ({assessment_summary}) d
