-- Share of (non-completer, completer) pairs ranked correctly by the score; ties count half.
WITH r AS (SELECT risk_score_total AS s, did_not_complete AS y FROM ({student_risk}) x),
p AS (SELECT s FROM r WHERE y = 1), n AS (SELECT s FROM r WHERE y = 0),
wins AS (
  SELECT sum(CASE WHEN p.s > n.s THEN 1.0 WHEN p.s = n.s THEN 0.5 ELSE 0.0 END) AS w
  FROM p CROSS JOIN n
)
SELECT (SELECT CAST(count(*) AS BIGINT) FROM p) AS n_positive,
       (SELECT CAST(count(*) AS BIGINT) FROM n) AS n_negative,
       CASE WHEN (SELECT count(*) FROM p) > 0 AND (SELECT count(*) FROM n) > 0
            THEN CAST(w AS DOUBLE) / ((SELECT count(*) FROM p) * (SELECT count(*) FROM n)) END AS auc
FROM wins
