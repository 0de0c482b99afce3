SELECT tranId, product_id, count(*) AS lines, CAST(sum(qty) AS BIGINT) AS total_qty,
       CAST(sum(amt) AS DECIMAL(28,2)) AS total_amt,
       arg_min(qty, (qty, amt, tran_dt)) AS kept_qty, arg_min(amt, (qty, amt, tran_dt)) AS kept_amt
FROM lines GROUP BY tranId, product_id HAVING count(*) >= 2
