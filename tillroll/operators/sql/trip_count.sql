SELECT member_id, CAST(year(tran_dt) AS INTEGER) AS year, count(*) AS trip_count
FROM hdr GROUP BY member_id, year(tran_dt)
