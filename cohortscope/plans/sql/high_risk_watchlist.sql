-- High-tier enrolments ranked per cohort by score, with the main reason.
WITH h AS (SELECT DISTINCT * FROM ({student_risk}) r WHERE risk_tier = 'High')
SELECT code_module, code_presentation,
       CAST(row_number() OVER (PARTITION BY code_module, code_presentation
                               ORDER BY risk_score_total DESC, id_student) AS INTEGER) AS rank,
       id_student, risk_score_total,
       CASE greatest(coalesce(risk_vle / 35, -1e308), coalesce(risk_assess / 25, -1e308),
                     coalesce(risk_timeliness / 15, -1e308), coalesce(risk_repeat / 10, -1e308),
                     coalesce(risk_imd / 10, -1e308), coalesce(risk_reg / 5, -1e308))
         WHEN coalesce(risk_vle / 35, -1e308) THEN 'risk_vle'
         WHEN coalesce(risk_assess / 25, -1e308) THEN 'risk_assess'
         WHEN coalesce(risk_timeliness / 15, -1e308) THEN 'risk_timeliness'
         WHEN coalesce(risk_repeat / 10, -1e308) THEN 'risk_repeat'
         WHEN coalesce(risk_imd / 10, -1e308) THEN 'risk_imd'
         ELSE 'risk_reg' END AS top_component,
       early_total_clicks, has_early_assessment
FROM h
