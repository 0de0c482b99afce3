SELECT CAST(year(tran_dt) AS INTEGER) AS year, CAST(month(tran_dt) AS INTEGER) AS month, count(*) AS baskets
FROM hdr GROUP BY year(tran_dt), month(tran_dt)
