WITH s AS (SELECT id, CASE lower(regexp_replace(labelS, '^\s+|\s+$', '', 'g')) WHEN 'verified' THEN 1 ELSE 0 END AS label FROM training WHERE lower(regexp_replace(labelS, '^\s+|\s+$', '', 'g')) IN ('verified', 'unverified')),
sp AS (SELECT id, label, (((id % 100) + 100) % 100 + 30 * label) / 130.0 AS score FROM s),
pr AS (SELECT *, CASE WHEN score >= 0.5 THEN 1 ELSE 0 END AS prediction FROM sp)
SELECT count(*) FILTER (WHERE prediction = 1 AND label = 1) AS tp, count(*) FILTER (WHERE prediction = 1 AND label = 0) AS fp,
  count(*) FILTER (WHERE prediction = 0 AND label = 1) AS fn, count(*) FILTER (WHERE prediction = 0 AND label = 0) AS tn FROM pr
