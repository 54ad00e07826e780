WITH cur AS (SELECT * FROM posts QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1)
SELECT id, list_filter((CASE WHEN lower(coalesce(full_text, '')) = '' THEN ['']
    WHEN regexp_matches(lower(coalesce(full_text, '')), '^[ \t\n\x0B\f\r]+$') THEN []::VARCHAR[]
    ELSE regexp_split_to_array(regexp_replace(lower(coalesce(full_text, '')), '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]') END), lambda w: NOT list_contains({STOP_WORDS}, lower(w))) AS filtered FROM cur
