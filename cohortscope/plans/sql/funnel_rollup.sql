-- Funnel counts and rates per cohort, per module and overall.
WITH c AS (
  SELECT code_module, code_presentation, CAST(count(*) AS BIGINT) AS n_registered,
         CAST(sum(is_active) AS BIGINT) AS n_active, CAST(sum(is_submitted) AS BIGINT) AS n_submitted,
         CAST(sum(is_passed) AS BIGINT) AS n_passed
  FROM ({funnel_stage_flags}) f
  GROUP BY ROLLUP (code_module, code_presentation)
)
SELECT code_module, code_presentation, n_registered, n_active, n_submitted, n_passed,
       CASE WHEN n_registered > 0 THEN CAST((20000 * n_active + n_registered) // (2 * n_registered) AS DOUBLE) / 100 END AS pct_active,
       CASE WHEN n_active > 0 THEN CAST((20000 * n_submitted + n_active) // (2 * n_active) AS DOUBLE) / 100 END AS pct_submitted_of_active,
       CASE WHEN n_submitted > 0 THEN CAST((20000 * n_passed + n_submitted) // (2 * n_submitted) AS DOUBLE) / 100 END AS pct_passed_of_submitted,
       CASE WHEN n_registered > 0 THEN CAST((20000 * n_passed + n_registered) // (2 * n_registered) AS DOUBLE) / 100 END AS overall_pass_rate
FROM c
