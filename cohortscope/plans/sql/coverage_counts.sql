-- Enrolments without early clicks, early coursework or a usable band.
SELECT CAST(count(*) FILTER (WHERE early_total_clicks = 0) AS BIGINT) AS zero_early_clicks,
       CAST(count(*) FILTER (WHERE has_early_assessment = 0) AS BIGINT) AS no_early_assessment,
       CAST(count(*) FILTER (WHERE has_imd_info = 0) AS BIGINT) AS missing_imd
FROM ({student_risk}) r
