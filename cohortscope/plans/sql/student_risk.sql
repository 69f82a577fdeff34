-- Day-30 risk score per base_students row: six scaled components, total and tier.
WITH feat AS (
  SELECT b.*,
         coalesce(vf.early_total_clicks, 0) AS early_total_clicks,
         coalesce(vf.early_active_days, 0) AS early_active_days,
         coalesce(vf.early_resources_accessed, 0) AS early_resources_accessed,
         CAST(coalesce(af.has_early_assessment, 0) AS INTEGER) AS has_early_assessment,
         coalesce(af.early_assessments_submitted, 0) AS early_assessments_submitted,
         af.early_avg_score,
         coalesce(af.early_fails, 0) AS early_fails,
         af.early_avg_days_late,
         su.total_assessments_submitted, su.overall_avg_score, su.weighted_avg_score,
         CAST(CASE WHEN b.imd_rank IS NOT NULL THEN 1 ELSE 0 END AS INTEGER) AS has_imd_info
  FROM ({base_students}) b
  LEFT JOIN ({early_vle_features}) vf ON b.code_module = vf.code_module
   AND b.code_presentation = vf.code_presentation AND b.id_student = vf.id_student
  LEFT JOIN ({early_assess_features}) af ON b.code_module = af.code_module
   AND b.code_presentation = af.code_presentation AND b.id_student = af.id_student
  LEFT JOIN ({assessment_summary}) su ON b.code_module = su.code_module
   AND b.code_presentation = su.code_presentation AND b.id_student = su.id_student
), st AS (
  SELECT CAST(min(early_total_clicks) AS DOUBLE) AS v_lo,
         CAST(max(early_total_clicks) AS DOUBLE) AS v_hi,
         min(early_avg_score) AS s_lo, max(early_avg_score) AS s_hi,
         quantile_cont(early_avg_score, 0.5) AS s_med,
         min(early_avg_days_late) AS t_lo, max(early_avg_days_late) AS t_hi,
         quantile_cont(early_avg_days_late, 0.5) AS t_med,
         CAST(min(imd_rank) AS DOUBLE) AS i_lo, CAST(max(imd_rank) AS DOUBLE) AS i_hi,
         quantile_cont(CAST(imd_rank AS DOUBLE), 0.5) AS i_med,
         CAST(min(date_registration) AS DOUBLE) AS r_lo,
         CAST(max(date_registration) AS DOUBLE) AS r_hi,
         quantile_cont(CAST(date_registration AS DOUBLE), 0.5) AS r_med
  FROM feat
), comp AS (
  SELECT f.*,
    CASE WHEN st.v_hi = st.v_lo THEN CAST(17.5 AS DOUBLE)
         ELSE round_even((1 - (CAST(f.early_total_clicks AS DOUBLE) - st.v_lo) / (st.v_hi - st.v_lo))
                         * CAST(35 AS DOUBLE) * CAST(100 AS DOUBLE), 0) / 100 END AS risk_vle,
    CASE WHEN f.has_early_assessment = 1 THEN
      CASE WHEN st.s_hi = st.s_lo THEN CAST(12.5 AS DOUBLE)
           ELSE round_even((1 - (coalesce(f.early_avg_score, st.s_med) - st.s_lo) / (st.s_hi - st.s_lo))
                           * CAST(25 AS DOUBLE) * CAST(100 AS DOUBLE), 0) / 100 END
      ELSE CAST(25 AS DOUBLE) END AS risk_assess,
    CASE WHEN f.has_early_assessment = 1 THEN
      CASE WHEN st.t_hi = st.t_lo THEN CAST(7.5 AS DOUBLE)
           ELSE round_even(((coalesce(f.early_avg_days_late, st.t_med) - st.t_lo) / (st.t_hi - st.t_lo))
                           * CAST(15 AS DOUBLE) * CAST(100 AS DOUBLE), 0) / 100 END
      ELSE CAST(15 AS DOUBLE) END AS risk_timeliness,
    CAST(f.is_repeat_attempt * 10 AS DOUBLE) AS risk_repeat,
    CASE WHEN st.i_hi = st.i_lo THEN CAST(5 AS DOUBLE)
         ELSE round_even((1 - (coalesce(CAST(f.imd_rank AS DOUBLE), st.i_med) - st.i_lo) / (st.i_hi - st.i_lo))
                         * CAST(10 AS DOUBLE) * CAST(100 AS DOUBLE), 0) / 100 END AS risk_imd,
    CASE WHEN st.r_hi = st.r_lo THEN CAST(2.5 AS DOUBLE)
         ELSE round_even(((coalesce(CAST(f.date_registration AS DOUBLE), st.r_med) - st.r_lo) / (st.r_hi - st.r_lo))
                         * CAST(5 AS DOUBLE) * CAST(100 AS DOUBLE), 0) / 100 END AS risk_reg
  FROM feat f CROSS JOIN st
), tot AS (
  SELECT *, round_even(greatest(least(
           coalesce(risk_vle, 0) + coalesce(risk_assess, 0) + coalesce(risk_timeliness, 0)
           + coalesce(risk_repeat, 0) + coalesce(risk_imd, 0) + coalesce(risk_reg, 0),
           CAST(100 AS DOUBLE)), CAST(0 AS DOUBLE)) * 10, 0) / 10 AS risk_score_total
  FROM comp
), cut AS (
  SELECT quantile_cont(risk_score_total, 0.33) AS p33,
         quantile_cont(risk_score_total, 0.66) AS p66
  FROM tot
)
SELECT id_student, code_module, code_presentation, gender, region, age_band, age_rank,
       highest_education, education_rank, imd_band, imd_rank, has_imd_info, disability,
       num_of_prev_attempts, is_repeat_attempt, studied_credits, date_registration,
       early_total_clicks, early_active_days, early_resources_accessed, has_early_assessment,
       early_assessments_submitted, early_avg_score, early_fails, early_avg_days_late,
       total_assessments_submitted, overall_avg_score, weighted_avg_score,
       risk_vle, risk_assess, risk_timeliness, risk_repeat, risk_imd, risk_reg,
       risk_score_total,
       CASE WHEN risk_score_total <= cut.p33 THEN 'Low'
            WHEN risk_score_total <= cut.p66 THEN 'Medium' ELSE 'High' END AS risk_tier,
       final_result, did_not_complete
FROM tot CROSS JOIN cut
