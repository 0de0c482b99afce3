SELECT product_id, year, month, monthly_sale,
       CAST(avg_cents AS DOUBLE) / 100 AS avg_monthly_sale,
       CASE WHEN avg_cents <> 0 THEN sign(sale_cents) * sign(avg_cents) *
         CAST((2 * abs(sale_cents) * 100 + abs(avg_cents)) // (2 * abs(avg_cents)) AS DOUBLE) / 100 END AS seasonality_index
FROM (
  SELECT *, CAST(monthly_sale * 100 AS HUGEINT) AS sale_cents,
    sign(sum(monthly_sale) OVER w) * ((2 * abs(CAST(sum(monthly_sale * 100) OVER w AS HUGEINT)) + 12) // 24) AS avg_cents
  FROM (
    SELECT d.product_id, CAST(year(d.tran_dt) AS INTEGER) AS year, CAST(month(d.tran_dt) AS INTEGER) AS month,
           CAST(sum(d.amt) AS DECIMAL(28,2)) AS monthly_sale
    FROM dtl d JOIN product p ON p.product_id = d.product_id
    GROUP BY d.product_id, year(d.tran_dt), month(d.tran_dt)
  )
  WINDOW w AS (PARTITION BY product_id, year)
)
