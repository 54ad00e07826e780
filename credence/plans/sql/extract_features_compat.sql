WITH cur AS (SELECT * FROM posts QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1),
f AS (SELECT id, full_text AS t, retweet_count::FLOAT::DOUBLE AS rt, favorite_count::FLOAT::DOUBLE AS fav,
  "user".followers_count::FLOAT::DOUBLE AS fol, "user".friends_count::FLOAT::DOUBLE AS fri,
  "user".statuses_count::FLOAT::DOUBLE AS sta, entities, "user" AS u, geo FROM cur)
SELECT id,
  length(t)::DOUBLE AS character_count,
  CASE WHEN t IS NULL THEN -1.0::DOUBLE ELSE len(string_split(t, ' '))::DOUBLE END AS word_count,
  CASE WHEN t IS NULL THEN 0.0::DOUBLE ELSE length(t)::DOUBLE / len(string_split(t, ' ')) END AS average_word_length,
  coalesce(CASE WHEN fav = 0 THEN NULL ELSE rt / fav END, 0.0::DOUBLE) AS favourite_retweet_ratio,
  coalesce(CASE WHEN fri = 0 THEN NULL ELSE fol / fri END, 0.0::DOUBLE) AS following_followers_ratio,
  CASE WHEN coalesce(len(entities.urls), -1) <> 0 THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END AS contains_url,
  CASE WHEN u.url IS NOT NULL THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END AS user_has_url,
  coalesce(len(entities.hashtags), -1)::DOUBLE AS hashtag_count,
  CASE WHEN geo IS NOT NULL THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END AS has_geo,
  u.verified::DOUBLE AS user_verified,
  (NOT u.default_profile)::DOUBLE AS changed_profile,
  (NOT u.default_profile_image)::DOUBLE AS changed_picture,
  ((NOT u.default_profile) AND (NOT u.default_profile_image))::DOUBLE AS changed_user_profile,
  0.0::DOUBLE AS contains_media,
  length(u.description)::DOUBLE AS description_length,
  rt AS retweet_count, fav AS favorite_count, fol AS followers_count, fri AS friends_count, sta AS statuses_count
FROM f
