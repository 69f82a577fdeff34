-- Cohorts whose funnel rises from one stage to the next.
SELECT CAST(count(*) FILTER (WHERE n_active > n_registered OR n_submitted > n_active
                             OR n_passed > n_submitted) AS BIGINT) AS violations
FROM ({funnel_summary}) f
