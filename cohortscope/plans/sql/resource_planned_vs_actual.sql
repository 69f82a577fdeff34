-- Planned against actual weeks of use per resource.
WITH c AS (
  SELECT id_site, sum_click, CAST(trunc((date + 6) / 7) AS BIGINT) AS wk FROM student_vle
)
SELECT r.id_site, r.activity_type, r.week_from, r.week_to,
       CAST(count(c.id_site) AS BIGINT) AS n_rows,
       CAST(coalesce(sum(c.sum_click), 0) AS BIGINT) AS total_clicks,
       min(c.wk) AS first_week, max(c.wk) AS last_week,
       CASE WHEN r.week_from IS NOT NULL AND r.week_to IS NOT NULL THEN
         CAST(sum(CASE WHEN c.wk BETWEEN r.week_from AND r.week_to THEN c.sum_click ELSE 0 END) AS DOUBLE)
         / nullif(CAST(coalesce(sum(c.sum_click), 0) AS DOUBLE), 0) END AS share_in_plan
FROM vle r LEFT JOIN c ON r.id_site = c.id_site
GROUP BY r.id_site, r.activity_type, r.week_from, r.week_to
