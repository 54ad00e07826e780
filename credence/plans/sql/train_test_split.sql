SELECT DISTINCT id,
  CASE WHEN ('0x' || substr(md5('credence:split:' || id::VARCHAR), 1, 8))::BIGINT % 100 < 70 THEN 'train' ELSE 'test' END AS side
FROM training WHERE lower(regexp_replace(labelS, '^\s+|\s+$', '', 'g')) IN ('verified', 'unverified')
