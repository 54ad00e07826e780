WITH latest AS (SELECT DISTINCT ON (location_id, as_of, position) t.* FROM trends t
  JOIN (SELECT location_id, max(as_of) AS as_of FROM trends GROUP BY location_id) m USING (location_id, as_of)), names AS (SELECT id, max(name) AS name FROM locations GROUP BY id),
top AS (SELECT location_id, row_number() OVER (PARTITION BY location_id ORDER BY position)::INT AS rank, name, tweet_volume
        FROM latest WHERE location_id = '1' AND NOT starts_with(name, '#') QUALIFY rank <= 10)
SELECT rank, top.name, CASE WHEN tweet_volume IS NULL OR tweet_volume = -1 THEN '<10000' ELSE tweet_volume::VARCHAR END AS volume_text,
  n.name AS location_name FROM top LEFT JOIN names n ON top.location_id = n.id
