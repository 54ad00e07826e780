WITH cur AS (SELECT * FROM posts QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1)
SELECT id, created_at, fetched_at, lang, full_text, retweet_count, favorite_count,
  retweeted_status.id AS retweet_of, geo.type AS geo_type, geo.coordinates AS geo_coordinates,
  list_transform(entities.urls, lambda x: x.url) AS urls,
  list_transform(entities.hashtags, lambda x: x.text) AS hashtags,
  list_transform(entities.user_mentions, lambda x: x.screen_name) AS mentions,
  list_transform(entities.media, lambda x: x.type) AS media_types,
  "user".id AS user_id, "user".screen_name AS user_screen_name, "user".description AS user_description,
  "user".url AS user_url, "user".followers_count AS user_followers_count,
  "user".friends_count AS user_friends_count, "user".statuses_count AS user_statuses_count,
  "user".verified AS user_verified, "user".default_profile AS user_default_profile,
  "user".default_profile_image AS user_default_profile_image FROM cur
