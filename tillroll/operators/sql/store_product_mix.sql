SELECT store_id, year, month, category, sales,
       CASE WHEN total <> 0 THEN CAST(round(CAST(sales AS DOUBLE) / CAST(total AS DOUBLE), 4) AS DOUBLE) END AS share
FROM (
  SELECT *, sum(sales) OVER (PARTITION BY store_id, year, month) AS total
  FROM (
    SELECT h.store_id, CAST(year(h.tran_dt) AS INTEGER) AS year, CAST(month(h.tran_dt) AS INTEGER) AS month,
           p.category, CAST(sum(d.amt) AS DECIMAL(28,2)) AS sales
    FROM dtl d JOIN hdr h ON h.tranId = d.tranId JOIN product p ON p.product_id = d.product_id
    GROUP BY ALL
  )
)
