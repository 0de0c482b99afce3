SELECT member_id, membership, member_discount FROM (
SELECT member_id, count(*) AS yearly_trip_count,
  CASE WHEN count(*) >= 270 THEN 'Platinum' WHEN count(*) >= 250 THEN 'Gold'
       WHEN count(*) >= 230 THEN 'silver' ELSE 'Bronze' END AS membership,
  CASE WHEN count(*) >= 270 THEN '15%' WHEN count(*) >= 250 THEN '10%'
       WHEN count(*) >= 230 THEN '5%' ELSE 'No_discount' END AS member_discount
FROM hdr GROUP BY member_id
)
