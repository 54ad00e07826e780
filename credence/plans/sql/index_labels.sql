SELECT id, labelS, CASE lower(regexp_replace(labelS, '^\s+|\s+$', '', 'g')) WHEN 'verified' THEN 1.0 ELSE 0.0 END AS label FROM training WHERE lower(regexp_replace(labelS, '^\s+|\s+$', '', 'g')) IN ('verified', 'unverified')
