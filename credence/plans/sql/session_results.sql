WITH cur AS (SELECT * FROM posts QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1),
r AS (SELECT DISTINCT ON (request_id) * FROM search_requests),
rq AS (SELECT request_id, session_id, page, lang, lower(regexp_replace(regexp_replace(regexp_replace(query, '^\s+|\s+$', '', 'g'), '^"(.*)"$', '\1', 's'), '^\s+|\s+$', '', 'g')) AS q, lower(regexp_replace(setting, '^\s+|\s+$', '', 'g')) AS st
       FROM r WHERE lower(regexp_replace(setting, '^\s+|\s+$', '', 'g')) IN ('top', 'new')),
combos AS (SELECT DISTINCT q, st, lang FROM rq WHERE length(q) > 0),
q AS (SELECT DISTINCT q AS query FROM combos),
tag_m AS (SELECT q.query, p.id FROM q JOIN cur p ON starts_with(q.query, '#')
    AND list_contains(list_transform(p.entities.hashtags, lambda h: lower(h.text)), substr(q.query, 2))),
name_m AS (SELECT q.query, p.id FROM q JOIN cur p ON starts_with(q.query, '@')
    AND list_contains(list_transform(p.entities.user_mentions, lambda m: lower(m.screen_name)), substr(q.query, 2))),
cand AS (SELECT q.query, p.id, lower(p.full_text) AS t FROM q JOIN cur p ON NOT starts_with(q.query, '#')
    AND NOT starts_with(q.query, '@') AND contains(lower(p.full_text), q.query)),
phrase_m AS (SELECT query, id FROM cand WHERE regexp_matches(t, '(^|[^\p{L}\p{N}_])' || regexp_escape(query) || '([^\p{L}\p{N}_]|$)')),
matches AS (SELECT * FROM tag_m UNION ALL SELECT * FROM name_m UNION ALL SELECT * FROM phrase_m),
m AS (SELECT c.q, c.st, c.lang, p.id, p.retweeted_status IS NOT NULL AS rtw,
        row_number() OVER (PARTITION BY c.q, c.st, c.lang
                           ORDER BY CASE WHEN c.st = 'top' THEN -(coalesce(p.retweet_count, 0) + coalesce(p.favorite_count, 0)) ELSE -epoch_us(p.created_at) END, p.id DESC) - 1 AS rk
      FROM combos c JOIN matches x ON x.query = c.q JOIN cur p ON p.id = x.id
      WHERE c.lang IS NULL OR p.lang = c.lang)
SELECT rq.session_id, rq.request_id, rq.page,
  (row_number() OVER (PARTITION BY rq.session_id ORDER BY rq.page, rq.request_id, m.rk) - 1)::INT AS ordinal, m.id
FROM rq JOIN m ON rq.q = m.q AND rq.st = m.st AND rq.lang IS NOT DISTINCT FROM m.lang AND m.rk // 25 = rq.page
WHERE NOT m.rtw
