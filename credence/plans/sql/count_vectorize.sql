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
           GROUP BY pc.id, vocab.term_index, pc.term)
SELECT * FROM counts
