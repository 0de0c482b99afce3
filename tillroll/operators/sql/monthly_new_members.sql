SELECT CAST(year(first_day) AS INTEGER) AS year, CAST(month(first_day) AS INTEGER) AS month,
       count(*) AS new_members
FROM (SELECT member_id, min(tran_dt) AS first_day FROM hdr GROUP BY member_id)
GROUP BY year(first_day), month(first_day)
