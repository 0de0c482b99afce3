SELECT h.store_id, h.tran_dt, count(*) AS baskets,
       CAST(coalesce(sum(b.n), 0) AS BIGINT) AS detail_lines,
       CAST(coalesce(sum(b.amt), 0) AS DECIMAL(28,2)) AS sales
FROM hdr h LEFT JOIN (SELECT tranId, count(*) AS n, sum(amt) AS amt FROM dtl GROUP BY tranId) b
  ON b.tranId = h.tranId
GROUP BY h.store_id, h.tran_dt
