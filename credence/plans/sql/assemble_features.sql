WITH cur AS (SELECT * FROM posts QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1), v AS (SELECT row_number() OVER () AS rid, list_filter((CASE WHEN lower(coalesce(full_text, '')) = '' THEN ['']
    WHEN regexp_matches(lower(coalesce(full_text, '')), '^[ \t\n\x0B\f\r]+$') THEN []::VARCHAR[]
    ELSE regexp_split_to_array(regexp_replace(lower(coalesce(full_text, '')), '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]') END), lambda w: NOT list_contains({STOP_WORDS}, lower(w))) AS filtered FROM training WHERE lower(regexp_replace(labelS, '^\s+|\s+$', '', 'g')) IN ('verified', 'unverified')),
terms AS (SELECT rid, unnest(filtered) AS term FROM v),
stats AS (SELECT term, count(*) AS term_count, count(DISTINCT rid) AS doc_count FROM terms GROUP BY term),
vocab AS (SELECT (row_number() OVER (ORDER BY term_count DESC, term) - 1)::INT AS term_index, term, term_count, doc_count
          FROM (SELECT * FROM stats WHERE doc_count >= 10 ORDER BY term_count DESC, term LIMIT 2048)), pc AS (SELECT id, unnest(list_filter((CASE WHEN lower(coalesce(full_text, '')) = '' THEN ['']
    WHEN regexp_matches(lower(coalesce(full_text, '')), '^[ \t\n\x0B\f\r]+$') THEN []::VARCHAR[]
    ELSE regexp_split_to_array(regexp_replace(lower(coalesce(full_text, '')), '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]') END), lambda w: NOT list_contains({STOP_WORDS}, lower(w)))) AS term FROM cur),
counts AS (SELECT pc.id, vocab.term_index, pc.term, count(*)::DOUBLE AS count FROM pc JOIN vocab USING (term)
           GROUP BY pc.id, vocab.term_index, pc.term),
feats AS (SELECT id, length(coalesce(full_text, ''))::DOUBLE AS character_count,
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
  coalesce("user".statuses_count, 0)::DOUBLE AS statuses_count FROM cur),
cells AS (
  SELECT id, 0 AS position, 'character_count' AS name, character_count AS value FROM feats UNION ALL
  SELECT id, 1 AS position, 'word_count' AS name, word_count AS value FROM feats UNION ALL
  SELECT id, 2 AS position, 'contains_url' AS name, contains_url AS value FROM feats UNION ALL
  SELECT id, 3 AS position, 'hashtag_count' AS name, hashtag_count AS value FROM feats UNION ALL
  SELECT id, 4 AS position, 'retweet_count' AS name, retweet_count AS value FROM feats UNION ALL
  SELECT id, 5 AS position, 'favorite_count' AS name, favorite_count AS value FROM feats UNION ALL
  SELECT id, 6 AS position, 'followers_count' AS name, followers_count AS value FROM feats UNION ALL
  SELECT id, 7 AS position, 'friends_count' AS name, friends_count AS value FROM feats UNION ALL
  SELECT id, 8 AS position, 'statuses_count' AS name, statuses_count AS value FROM feats UNION ALL
  SELECT id, 9 AS position, 'user_has_url' AS name, user_has_url AS value FROM feats UNION ALL
  SELECT id, 10 AS position, 'user_verified' AS name, user_verified AS value FROM feats UNION ALL
  SELECT id, 11 AS position, 'changed_profile' AS name, changed_profile AS value FROM feats UNION ALL
  SELECT id, 12 AS position, 'changed_picture' AS name, changed_picture AS value FROM feats UNION ALL
  SELECT id, 13 AS position, 'contains_media' AS name, contains_media AS value FROM feats UNION ALL
  SELECT id, 14 AS position, 'description_length' AS name, description_length AS value FROM feats
  UNION ALL SELECT id, term_index + 15 AS position, term AS name, count AS value FROM counts)
SELECT id, position::INT AS position, name, value FROM cells WHERE value <> 0
