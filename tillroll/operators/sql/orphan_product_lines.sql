SELECT product_id, count(*) AS lines, count(DISTINCT tranId) AS baskets,
       CAST(sum(amt) AS DECIMAL(28,2)) AS amt, min(tran_dt) AS first_day, max(tran_dt) AS last_day
FROM lines WHERE product_id NOT IN (SELECT line_no FROM product_list WHERE line_no IS NOT NULL)
GROUP BY product_id
