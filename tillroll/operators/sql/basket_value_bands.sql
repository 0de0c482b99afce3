SELECT h.store_id, CAST(year(h.tran_dt) AS INTEGER) AS year, CAST(month(h.tran_dt) AS INTEGER) AS month,
       CAST(floor(b.amt / 25) * 25 AS BIGINT) AS band_from, count(*) AS baskets,
       CAST(sum(b.amt) AS DECIMAL(28,2)) AS sales
FROM hdr h JOIN (SELECT tranId, sum(amt) AS amt FROM dtl GROUP BY tranId) b ON b.tranId = h.tranId
GROUP BY ALL
