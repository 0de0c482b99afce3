-- standalone: distinct scans dated on or before the history's mark.
SELECT CAST(scan_ts AS DATE) AS scan_day, count(*) AS scans, count(DISTINCT basket_seq) AS baskets,
       min(received_ts) AS first_received, max(received_ts) AS last_received
FROM (SELECT DISTINCT * FROM till_feed)
WHERE CAST(scan_ts AS DATE) <= (
  SELECT max(CASE WHEN regexp_full_match(start, '[0-9]{2}-[0-9]{2}-[0-9]{4}')
                  THEN CAST(try_strptime(start, '%d-%m-%Y') AS DATE) END)
  FROM pos_history
  WHERE start IS NOT NULL AND tranId IS NOT NULL AND description IS NOT NULL AND category IS NOT NULL
    AND store_name IS NOT NULL AND qty IS NOT NULL AND price IS NOT NULL AND fs_name IS NOT NULL
    AND ls_name IS NOT NULL AND member_id IS NOT NULL AND product_id IS NOT NULL AND store_id IS NOT NULL)
GROUP BY CAST(scan_ts AS DATE)
