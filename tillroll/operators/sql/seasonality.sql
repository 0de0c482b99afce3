SELECT m.product_id, p.description, p.category, m.year, m.month, m.monthly_sale,
       CAST(m.avg_cents AS DOUBLE) / 100 AS avg_monthly_Sale,
       CASE WHEN m.avg_cents <> 0 THEN
         sign(m.sale_cents) * sign(m.avg_cents) *
         CAST((2 * abs(m.sale_cents) * 100 + abs(m.avg_cents)) // (2 * abs(m.avg_cents)) AS DOUBLE) / 100 END
         AS seasonality_index
FROM (
  SELECT *, CAST(monthly_sale * 100 AS HUGEINT) AS sale_cents,
    sign(sum(monthly_sale * 100) OVER w) *
      ((2 * abs(CAST(sum(monthly_sale * 100) OVER w AS HUGEINT)) + count(*) OVER w) // (2 * count(*) OVER w)) AS avg_cents
  FROM (
    SELECT product_id, CAST(year(tran_dt) AS INTEGER) AS year, CAST(month(tran_dt) AS INTEGER) AS month,
           CAST(sum(amt) AS DECIMAL(28,2)) AS monthly_sale
    FROM dtl GROUP BY product_id, year(tran_dt), month(tran_dt)
  )
  WINDOW w AS (PARTITION BY product_id, year)
) m JOIN product p ON p.product_id = m.product_id
