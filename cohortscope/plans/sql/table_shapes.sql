-- Rows and columns of the inputs, the six derived tables and the risk export.
SELECT * FROM ({load_dataset}) i
UNION ALL SELECT 'base_students', CAST(count(*) AS BIGINT), CAST(20 AS INTEGER) FROM ({base_students}) a
UNION ALL SELECT 'early_vle_features', count(*), 6 FROM ({early_vle_features}) b
UNION ALL SELECT 'early_assess_features', count(*), 8 FROM ({early_assess_features}) c
UNION ALL SELECT 'assessment_summary', count(*), 8 FROM ({assessment_summary}) d
UNION ALL SELECT 'funnel_summary', count(*), 13 FROM ({funnel_summary}) e
UNION ALL SELECT 'cohort_trends', count(*), 7 FROM ({cohort_trends}) f
UNION ALL SELECT 'student_risk', count(*), 38 FROM ({student_risk}) g
