, reached AS (
  SELECT h.*, (SELECT count(*) FROM hdr p WHERE p.member_id = h.member_id AND p.tran_dt < h.tran_dt) AS earlier,
    (SELECT sum(amt) FROM dtl d WHERE d.tranId = h.tranId) AS amt
  FROM hdr h
), tiered AS (
  SELECT *, CASE WHEN earlier >= 270 THEN 'Platinum' WHEN earlier >= 250 THEN 'Gold' WHEN earlier >= 230 THEN 'silver' ELSE 'Bronze' END AS membership
  FROM reached
)
SELECT store_id, year(tran_dt) AS year, month(tran_dt) AS month, membership, count(*) AS baskets, CAST(sum(amt) AS DECIMAL(28,2)) AS sales,
  CAST(CAST(sum(amt) AS DECIMAL(28,2)) * CASE membership WHEN 'Platinum' THEN 0.15 WHEN 'Gold' THEN 0.10 WHEN 'silver' THEN 0.05 ELSE 0.00 END
       AS DECIMAL(30,4)) AS discount
FROM tiered GROUP BY store_id, year(tran_dt), month(tran_dt), membership
