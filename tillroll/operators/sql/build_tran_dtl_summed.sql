SELECT tranId, product_id, CAST(sum(qty) AS BIGINT) AS qty, CAST(sum(amt) AS DECIMAL(28,2)) AS amt,
       min(tran_dt) AS tran_dt
FROM lines GROUP BY tranId, product_id
