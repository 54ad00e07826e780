WITH s AS (SELECT id, CASE lower(regexp_replace(labelS, '^\s+|\s+$', '', 'g')) WHEN 'verified' THEN 1 ELSE 0 END AS label FROM training WHERE lower(regexp_replace(labelS, '^\s+|\s+$', '', 'g')) IN ('verified', 'unverified')),
sp AS (SELECT id, label, (((id % 100) + 100) % 100 + 30 * label) / 130.0 AS score FROM s),
pr AS (SELECT *, CASE WHEN score >= 0.5 THEN 1 ELSE 0 END AS prediction FROM sp),
g AS (SELECT score, sum(label) AS p, sum(1 - label) AS n FROM pr GROUP BY score),
c AS (SELECT score, p, n, sum(n) OVER (ORDER BY score) AS cn FROM g),
t AS (SELECT sum(p) AS tp, sum(n) AS tn, sum(p * (cn - n / 2.0)) AS area FROM c)
SELECT CASE WHEN tp = 0 OR tn = 0 THEN NULL ELSE area / (tp * tn) END AS auc, tp::BIGINT AS positives, tn::BIGINT AS negatives FROM t
