WITH cur AS (SELECT * FROM posts QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1)
SELECT id, retweeted_status IS NOT NULL AS is_retweet FROM cur p WHERE coalesce(CASE WHEN starts_with('power outage', '#') THEN list_contains(list_transform(p.entities.hashtags, lambda h: lower(h.text)), substr('power outage', 2))
    WHEN starts_with('power outage', '@') THEN list_contains(list_transform(p.entities.user_mentions, lambda m: lower(m.screen_name)), substr('power outage', 2))
    ELSE contains(lower(p.full_text), 'power outage') AND regexp_matches(lower(p.full_text), '(^|[^\p{L}\p{N}_])' || regexp_escape('power outage') || '([^\p{L}\p{N}_]|$)') END, false)
