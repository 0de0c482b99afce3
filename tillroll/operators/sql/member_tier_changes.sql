SELECT member_id, year, previous_year, previous_membership, membership FROM (
  SELECT member_id, year, membership,
         lag(year) OVER (PARTITION BY member_id ORDER BY year) AS previous_year,
         lag(membership) OVER (PARTITION BY member_id ORDER BY year) AS previous_membership
  FROM (
    SELECT member_id, CAST(year(tran_dt) AS INTEGER) AS year,
      CASE WHEN count(*) >= 270 THEN 'Platinum' WHEN count(*) >= 250 THEN 'Gold'
           WHEN count(*) >= 230 THEN 'silver' ELSE 'Bronze' END AS membership
    FROM hdr GROUP BY member_id, year(tran_dt)
  )
) WHERE previous_year IS NOT NULL AND previous_membership <> membership
