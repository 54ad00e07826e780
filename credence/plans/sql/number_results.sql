WITH cur AS (SELECT * FROM posts QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1), r AS (
SELECT (row_number() OVER (ORDER BY -(coalesce(p.retweet_count, 0) + coalesce(p.favorite_count, 0)), p.id DESC) - 1)::INT AS rank, p.id, p.retweeted_status IS NOT NULL AS is_retweet
FROM cur p WHERE coalesce(CASE WHEN starts_with('power outage', '#') THEN list_contains(list_transform(p.entities.hashtags, lambda h: lower(h.text)), substr('power outage', 2))
    WHEN starts_with('power outage', '@') THEN list_contains(list_transform(p.entities.user_mentions, lambda m: lower(m.screen_name)), substr('power outage', 2))
    ELSE regexp_matches(lower(p.full_text), '(^|[^\p{L}\p{N}_])' || regexp_escape('power outage') || '([^\p{L}\p{N}_]|$)') END, false))
SELECT (rank // 25)::INT AS page, (row_number() OVER (ORDER BY rank) - 1)::INT AS ordinal, id FROM r WHERE NOT is_retweet
