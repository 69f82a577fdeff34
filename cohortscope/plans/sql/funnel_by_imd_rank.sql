-- Funnel counts per cohort and deprivation rank.
WITH r AS (SELECT DISTINCT code_module, code_presentation, id_student, imd_rank FROM ({base_students}) b),
c AS (
  SELECT f.code_module, f.code_presentation, r.imd_rank, CAST(count(*) AS BIGINT) AS n_registered,
         CAST(sum(is_active) AS BIGINT) AS n_active, CAST(sum(is_submitted) AS BIGINT) AS n_submitted,
         CAST(sum(is_passed) AS BIGINT) AS n_passed
  FROM ({funnel_stage_flags}) f
  LEFT JOIN r ON f.code_module = r.code_module AND f.code_presentation = r.code_presentation
   AND f.id_student = r.id_student
  GROUP BY ALL
)
SELECT code_module, code_presentation, imd_rank, n_registered, n_active, n_submitted, n_passed,
       CASE WHEN n_registered > 0 THEN CAST((20000 * n_passed + n_registered) // (2 * n_registered) AS DOUBLE) / 100 END AS overall_pass_rate
FROM c
