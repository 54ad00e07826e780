WITH latest AS (SELECT DISTINCT ON (location_id, as_of, position) t.* FROM trends t
  JOIN (SELECT location_id, max(as_of) AS as_of FROM trends GROUP BY location_id) m USING (location_id, as_of)), names AS (SELECT id, max(name) AS name FROM locations GROUP BY id)
SELECT l.location_id, n.name AS location_name, l.position, l.name FROM latest l LEFT JOIN names n ON l.location_id = n.id
