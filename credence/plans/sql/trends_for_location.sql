WITH latest AS (SELECT DISTINCT ON (location_id, as_of, position) t.* FROM trends t
  JOIN (SELECT location_id, max(as_of) AS as_of FROM trends GROUP BY location_id) m USING (location_id, as_of))
SELECT position, name, tweet_volume, as_of FROM latest WHERE location_id = '1'
