WITH caps AS (SELECT DISTINCT ON (capture_id) capture_id, fetched_at, payload FROM raw_posts),
valid AS (SELECT *, CASE WHEN json_type(payload, '$.created_at') = 'VARCHAR' THEN json_extract_string(payload, '$.created_at') END AS ca FROM caps
          WHERE payload IS NOT NULL AND json_valid(payload) AND json_type(payload) = 'OBJECT'),
parsed AS (
SELECT capture_id, CASE WHEN json_type(payload, '$.id') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(payload, '$.id') AS BIGINT) END AS id, CASE WHEN regexp_matches(ca, '^(Mon|Tue|Wed|Thu|Fri|Sat|Sun) (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) [0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} \+0000 [0-9]{4}$') THEN try_strptime(substr(ca, 5), '%b %d %H:%M:%S +0000 %Y') END AS created_at, fetched_at,
  CASE WHEN json_type(payload, '$.lang') = 'VARCHAR' THEN json_extract_string(payload, '$.lang') END AS lang, CASE WHEN json_type(payload, '$.full_text') = 'VARCHAR' THEN json_extract_string(payload, '$.full_text') END AS full_text,
  CASE WHEN json_type(payload, '$.retweet_count') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(payload, '$.retweet_count') AS BIGINT) END AS retweet_count, CASE WHEN json_type(payload, '$.favorite_count') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(payload, '$.favorite_count') AS BIGINT) END AS favorite_count,
  CASE WHEN json_type(payload, '$.retweeted_status.id') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(payload, '$.retweeted_status.id') AS BIGINT) END AS retweet_of, CASE WHEN json_type(payload, '$.geo.type') = 'VARCHAR' THEN json_extract_string(payload, '$.geo.type') END AS geo_type, CASE WHEN json_type(payload, '$.geo.coordinates') = 'ARRAY' THEN list_transform(json_extract(payload, '$.geo.coordinates[*]'), lambda e: CASE WHEN json_type(e) IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN e::DOUBLE END) END AS geo_coordinates,
  CASE WHEN json_type(payload, '$.entities.urls') = 'ARRAY' THEN list_transform(json_extract(payload, '$.entities.urls[*]'), lambda e: CASE WHEN json_type(e, '$.url') = 'VARCHAR' THEN json_extract_string(e, '$.url') END) END AS urls, CASE WHEN json_type(payload, '$.entities.hashtags') = 'ARRAY' THEN list_transform(json_extract(payload, '$.entities.hashtags[*]'), lambda e: CASE WHEN json_type(e, '$.text') = 'VARCHAR' THEN json_extract_string(e, '$.text') END) END AS hashtags,
  CASE WHEN json_type(payload, '$.entities.user_mentions') = 'ARRAY' THEN list_transform(json_extract(payload, '$.entities.user_mentions[*]'), lambda e: CASE WHEN json_type(e, '$.screen_name') = 'VARCHAR' THEN json_extract_string(e, '$.screen_name') END) END AS mentions, CASE WHEN json_type(payload, '$.entities.media') = 'ARRAY' THEN list_transform(json_extract(payload, '$.entities.media[*]'), lambda e: CASE WHEN json_type(e, '$.type') = 'VARCHAR' THEN json_extract_string(e, '$.type') END) END AS media_types,
  CASE WHEN json_type(payload, '$.user.id') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(payload, '$.user.id') AS BIGINT) END AS user_id, CASE WHEN json_type(payload, '$.user.screen_name') = 'VARCHAR' THEN json_extract_string(payload, '$.user.screen_name') END AS user_screen_name,
  CASE WHEN json_type(payload, '$.user.description') = 'VARCHAR' THEN json_extract_string(payload, '$.user.description') END AS user_description, CASE WHEN json_type(payload, '$.user.url') = 'VARCHAR' THEN json_extract_string(payload, '$.user.url') END AS user_url,
  CASE WHEN json_type(payload, '$.user.followers_count') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(payload, '$.user.followers_count') AS BIGINT) END AS user_followers_count, CASE WHEN json_type(payload, '$.user.friends_count') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(payload, '$.user.friends_count') AS BIGINT) END AS user_friends_count,
  CASE WHEN json_type(payload, '$.user.statuses_count') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(payload, '$.user.statuses_count') AS BIGINT) END AS user_statuses_count, CASE WHEN json_type(payload, '$.user.verified') = 'BOOLEAN' THEN json_extract(payload, '$.user.verified')::BOOLEAN END AS user_verified,
  CASE WHEN json_type(payload, '$.user.default_profile') = 'BOOLEAN' THEN json_extract(payload, '$.user.default_profile')::BOOLEAN END AS user_default_profile, CASE WHEN json_type(payload, '$.user.default_profile_image') = 'BOOLEAN' THEN json_extract(payload, '$.user.default_profile_image')::BOOLEAN END AS user_default_profile_image
FROM valid WHERE json_type(payload, '$.user') = 'OBJECT'),
fresh AS (SELECT * EXCLUDE (capture_id), 1 AS src, capture_id AS cap FROM parsed WHERE id IS NOT NULL AND created_at IS NOT NULL),
store AS (SELECT id, created_at, fetched_at, lang, full_text, retweet_count, favorite_count,
  retweeted_status.id AS retweet_of, geo.type AS geo_type, geo.coordinates AS geo_coordinates,
  list_transform(entities.urls, lambda x: x.url) AS urls,
  list_transform(entities.hashtags, lambda x: x.text) AS hashtags,
  list_transform(entities.user_mentions, lambda x: x.screen_name) AS mentions,
  list_transform(entities.media, lambda x: x.type) AS media_types,
  "user".id AS user_id, "user".screen_name AS user_screen_name, "user".description AS user_description,
  "user".url AS user_url, "user".followers_count AS user_followers_count,
  "user".friends_count AS user_friends_count, "user".statuses_count AS user_statuses_count,
  "user".verified AS user_verified, "user".default_profile AS user_default_profile,
  "user".default_profile_image AS user_default_profile_image, 0 AS src, -1 AS cap FROM posts),
both_sides AS (SELECT * FROM store UNION ALL BY NAME SELECT * FROM fresh)
SELECT * EXCLUDE (src, cap) FROM both_sides
QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, src DESC, cap DESC) = 1
