SELECT DISTINCT feedback_id, post_id,
  CASE WHEN (prediction = 1.0) <> change THEN 'verified' ELSE 'unverified' END AS labelS
FROM feedback WHERE prediction IS NOT NULL AND change IS NOT NULL
