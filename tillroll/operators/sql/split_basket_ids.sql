SELECT sale_day, basket_no, count(DISTINCT tranId) AS ids, count(*) AS lines
FROM (
  SELECT tranId,
    CAST(try_strptime(regexp_extract(tranId, '^([0-9]{4}-[0-9]{2}-[0-9]{2})T', 1), '%Y-%m-%d') AS DATE) AS sale_day,
    TRY_CAST(regexp_extract(tranId, '_([0-9]+)$', 1) AS BIGINT) AS basket_no
  FROM lines
  WHERE regexp_full_match(tranId, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}-[0-9]{2}-[0-9]{2}-[0-9]{6}_[0-9]+_[0-9]+')
) GROUP BY sale_day, basket_no HAVING count(DISTINCT tranId) >= 2
