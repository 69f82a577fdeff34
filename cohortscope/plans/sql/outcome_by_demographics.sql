-- Non-completion for every subset of gender, age band and disability.
WITH d AS (SELECT DISTINCT * FROM student_info)
SELECT gender, age_band, disability,
       grouping(gender) = 1 AS is_gender_total, grouping(age_band) = 1 AS is_age_total,
       grouping(disability) = 1 AS is_disability_total,
       CAST(count(*) AS BIGINT) AS n_enrolments,
       avg(CASE WHEN final_result IN ('Withdrawn', 'Fail') THEN 1.0 ELSE 0.0 END)::DOUBLE AS did_not_complete_rate
FROM d GROUP BY CUBE (gender, age_band, disability)
