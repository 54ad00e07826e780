SELECT regexp_replace(regexp_replace(regexp_replace(query, '^\s+|\s+$', '', 'g'), '^"(.*)"$', '\1', 's'), '^\s+|\s+$', '', 'g') AS query, '1' AS searches, '0' AS credible, '0' AS uncredible,
  strftime(requested_at, '%Y-%m-%dT%H:%M:%S.%f') AS recent
FROM (SELECT DISTINCT ON (request_id) * FROM search_requests) WHERE page = 0
