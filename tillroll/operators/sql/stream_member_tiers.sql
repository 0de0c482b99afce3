-- standalone: all-time baskets per member straight from the till feed.
SELECT member_id, n AS yearly_trip_count,
  CASE WHEN n >= 270 THEN 'Platinum' WHEN n >= 250 THEN 'Gold' WHEN n >= 230 THEN 'silver' ELSE 'Bronze' END AS membership,
  CASE WHEN n >= 270 THEN '15%' WHEN n >= 250 THEN '10%' WHEN n >= 230 THEN '5%' ELSE 'No_discount' END AS member_discount
FROM (SELECT member_id, count(DISTINCT (CAST(scan_ts AS DATE), basket_seq)) AS n
      FROM till_feed WHERE member_id IS NOT NULL GROUP BY member_id)
