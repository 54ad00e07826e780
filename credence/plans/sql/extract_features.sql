WITH cur AS (SELECT * FROM posts QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1)
SELECT id, length(coalesce(full_text, ''))::DOUBLE AS character_count,
  len(string_split(coalesce(full_text, ''), ' '))::DOUBLE AS word_count,
  length(coalesce(full_text, ''))::DOUBLE / len(string_split(coalesce(full_text, ''), ' ')) AS average_word_length,
  CASE WHEN coalesce(favorite_count, 0) = 0 THEN 0.0 ELSE coalesce(retweet_count, 0)::DOUBLE / favorite_count END AS favourite_retweet_ratio,
  CASE WHEN coalesce("user".friends_count, 0) = 0 THEN 0.0 ELSE coalesce("user".followers_count, 0)::DOUBLE / "user".friends_count END AS following_followers_ratio,
  CASE WHEN coalesce(len(entities.urls), 0) > 0 THEN 1.0 ELSE 0.0 END AS contains_url,
  CASE WHEN "user".url IS NOT NULL THEN 1.0 ELSE 0.0 END AS user_has_url,
  coalesce(len(entities.hashtags), 0)::DOUBLE AS hashtag_count,
  CASE WHEN geo IS NOT NULL THEN 1.0 ELSE 0.0 END AS has_geo,
  CASE WHEN "user".verified THEN 1.0 ELSE 0.0 END AS user_verified,
  CASE WHEN NOT "user".default_profile THEN 1.0 ELSE 0.0 END AS changed_profile,
  CASE WHEN NOT "user".default_profile_image THEN 1.0 ELSE 0.0 END AS changed_picture,
  CASE WHEN (NOT "user".default_profile) AND (NOT "user".default_profile_image) THEN 1.0 ELSE 0.0 END AS changed_user_profile,
  CASE WHEN coalesce(len(entities.media), 0) > 0 THEN 1.0 ELSE 0.0 END AS contains_media,
  length(coalesce("user".description, ''))::DOUBLE AS description_length,
  coalesce(retweet_count, 0)::DOUBLE AS retweet_count,
  coalesce(favorite_count, 0)::DOUBLE AS favorite_count,
  coalesce("user".followers_count, 0)::DOUBLE AS followers_count,
  coalesce("user".friends_count, 0)::DOUBLE AS friends_count,
  coalesce("user".statuses_count, 0)::DOUBLE AS statuses_count FROM cur
