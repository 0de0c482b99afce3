-- standalone: trips per member and year straight from the till feed.
SELECT member_id, CAST(year(CAST(scan_ts AS DATE)) AS INTEGER) AS year,
       count(DISTINCT (CAST(scan_ts AS DATE), basket_seq)) AS trip_count
FROM till_feed WHERE member_id IS NOT NULL
GROUP BY member_id, year(CAST(scan_ts AS DATE))
