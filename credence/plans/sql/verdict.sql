SELECT DISTINCT feedback_id, prediction, CASE WHEN prediction IS NULL THEN NULL WHEN prediction = 0 THEN 'uncredible' ELSE 'credible' END AS verdict FROM feedback
