-- standalone: one id per till-feed basket.
SELECT CAST(scan_ts AS DATE) AS sale_day, basket_seq,
       strftime(CAST(scan_ts AS DATE), '%Y-%m-%d') || 'T' || strftime(min(scan_ts), '%H-%M-%S-%f') || '_'
         || CAST(965 * basket_seq AS VARCHAR) || '_' || CAST(basket_seq AS VARCHAR) AS tranId
FROM till_feed GROUP BY CAST(scan_ts AS DATE), basket_seq
