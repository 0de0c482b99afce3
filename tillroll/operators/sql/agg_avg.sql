SELECT member_id, date_diff('day', min(tran_dt), max(tran_dt)) / (count(*) - 1) AS mean_interval
FROM hdr GROUP BY member_id HAVING count(*) > 1
