WITH s AS (SELECT id, CASE lower(regexp_replace(labelS, '^\s+|\s+$', '', 'g')) WHEN 'verified' THEN 1 ELSE 0 END AS label FROM training WHERE lower(regexp_replace(labelS, '^\s+|\s+$', '', 'g')) IN ('verified', 'unverified')),
sp AS (SELECT id, label, (((id % 100) + 100) % 100 + 30 * label) / 130.0 AS score FROM s),
pr AS (SELECT *, CASE WHEN score >= 0.5 THEN 1 ELSE 0 END AS prediction FROM sp),
c AS (SELECT count(*) FILTER (WHERE prediction = 1 AND label = 1)::DOUBLE AS tp, count(*) FILTER (WHERE prediction = 1 AND label = 0)::DOUBLE AS fp,
  count(*) FILTER (WHERE prediction = 0 AND label = 1)::DOUBLE AS fn, count(*) FILTER (WHERE prediction = 0 AND label = 0)::DOUBLE AS tn FROM pr),
r AS (SELECT *, CASE WHEN tp + fp = 0 THEN NULL ELSE tp / (tp + fp) END AS p, CASE WHEN tp + fn = 0 THEN NULL ELSE tp / (tp + fn) END AS r FROM c)
SELECT CASE WHEN tp + fp + fn + tn = 0 THEN NULL ELSE (tp + tn) / (tp + fp + fn + tn) END AS accuracy, p AS precision, r AS recall,
  CASE WHEN p + r = 0 THEN NULL ELSE 2 * p * r / (p + r) END AS f1,
  CASE WHEN 0.25 * p + r = 0 THEN NULL ELSE 1.25 * p * r / (0.25 * p + r) END AS f_half,
  CASE WHEN 0.5 * p + r = 0 THEN NULL ELSE 1.25 * p * r / (0.5 * p + r) END AS f5_compat FROM r
