WITH typed AS (SELECT query, CASE WHEN regexp_matches(regexp_replace(searches, '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+$') THEN TRY_CAST(ltrim(regexp_replace(searches, '^\s+|\s+$', '', 'g'), '+') AS BIGINT) END AS searches, CASE WHEN regexp_matches(regexp_replace(credible, '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+$') THEN TRY_CAST(ltrim(regexp_replace(credible, '^\s+|\s+$', '', 'g'), '+') AS BIGINT) END AS credible, CASE WHEN regexp_matches(regexp_replace(uncredible, '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+$') THEN TRY_CAST(ltrim(regexp_replace(uncredible, '^\s+|\s+$', '', 'g'), '+') AS BIGINT) END AS uncredible, CASE WHEN regexp_matches(recent, '^([0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2})(:([0-9]{2})(\.([0-9]{1,9}))?)?$') THEN
    try_strptime(regexp_extract(recent, '^([0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2})(:([0-9]{2})(\.([0-9]{1,9}))?)?$', 1), '%Y-%m-%dT%H:%M')
    + to_microseconds(coalesce(TRY_CAST(nullif(regexp_extract(recent, '^([0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2})(:([0-9]{2})(\.([0-9]{1,9}))?)?$', 3), '') AS BIGINT), 0) * 1000000
                      + coalesce(TRY_CAST(nullif(rpad(regexp_extract(recent, '^([0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2})(:([0-9]{2})(\.([0-9]{1,9}))?)?$', 5), 6, '0')[1:6], '000000') AS BIGINT), 0)) END AS recent FROM searches)
SELECT query, credible, uncredible, CASE WHEN credible IS NULL OR uncredible IS NULL THEN NULL WHEN credible + uncredible = 0 THEN 0 ELSE floor(100.0 * credible / (credible + uncredible))::INT END AS percentage FROM typed
