WITH latest AS (SELECT DISTINCT ON (location_id, as_of, position) t.* FROM trends t
  JOIN (SELECT location_id, max(as_of) AS as_of FROM trends GROUP BY location_id) m USING (location_id, as_of))
SELECT location_id, row_number() OVER (PARTITION BY location_id ORDER BY position)::INT AS rank, position, name
FROM latest WHERE NOT starts_with(name, '#') QUALIFY rank <= 10
