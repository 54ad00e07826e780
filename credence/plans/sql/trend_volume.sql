SELECT DISTINCT location_id, as_of, position,
  CASE WHEN tweet_volume IS NULL OR tweet_volume = -1 THEN '<10000' ELSE tweet_volume::VARCHAR END AS volume_text FROM trends
