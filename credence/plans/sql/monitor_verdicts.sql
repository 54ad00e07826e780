WITH votes AS (
  SELECT DISTINCT ON (feedback_id) CAST(ts AS DATE) AS day, prediction = 1 AS shown, (prediction = 1) <> change AS verified
  FROM feedback WHERE prediction IS NOT NULL AND change IS NOT NULL),
days AS (
  SELECT day, count(*) AS votes, count(*) FILTER (shown AND verified) AS tp, count(*) FILTER (shown AND NOT verified) AS fp,
         count(*) FILTER (NOT shown AND verified) AS fn, count(*) FILTER (NOT shown AND NOT verified) AS tn
  FROM votes GROUP BY day)
SELECT *, (tp + tn) / votes AS accuracy, tp / nullif(tp + fp, 0) AS precision, tp / nullif(tp + fn, 0) AS recall FROM days
