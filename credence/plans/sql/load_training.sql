SELECT id, fetched_at, full_text, lower(regexp_replace(labelS, '^\s+|\s+$', '', 'g')) AS labelS, CASE lower(regexp_replace(labelS, '^\s+|\s+$', '', 'g')) WHEN 'verified' THEN 1 ELSE 0 END AS label
FROM training WHERE lower(regexp_replace(labelS, '^\s+|\s+$', '', 'g')) IN ('verified', 'unverified')
