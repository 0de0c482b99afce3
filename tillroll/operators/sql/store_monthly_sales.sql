SELECT store_id, year, month, sales, baskets, members,
       CAST((2 * CAST(sales * 100 AS HUGEINT) * 100 + baskets * 100) // (2 * baskets * 100) AS DOUBLE) / 100
         AS avg_basket_value
FROM (
  SELECT h.store_id, CAST(year(h.tran_dt) AS INTEGER) AS year, CAST(month(h.tran_dt) AS INTEGER) AS month,
         CAST(coalesce(sum(b.amt), 0) AS DECIMAL(28,2)) AS sales, count(*) AS baskets,
         count(DISTINCT h.member_id) AS members
  FROM hdr h LEFT JOIN (SELECT tranId, sum(amt) AS amt FROM dtl GROUP BY tranId) b ON b.tranId = h.tranId
  GROUP BY h.store_id, year(h.tran_dt), month(h.tran_dt)
)
