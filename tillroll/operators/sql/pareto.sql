SELECT product_id, year, total_sale,
       CAST(sum(total_sale) OVER (ORDER BY total_sale DESC RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
            AS DECIMAL(38,2)) AS cumulative_total,
       CASE WHEN sum(total_sale) OVER () <> 0 THEN
         CAST((2 * CAST(sum(total_sale) OVER (ORDER BY total_sale DESC RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) * 100 AS HUGEINT) * 100 * 100
               + CAST(sum(total_sale) OVER () * 100 AS HUGEINT))
              // (2 * CAST(sum(total_sale) OVER () * 100 AS HUGEINT)) AS DOUBLE) / 100 END AS cumulative_percentage
FROM (
  SELECT d.product_id, CAST(year(d.tran_dt) AS INTEGER) AS year, CAST(sum(d.amt) AS DECIMAL(28,2)) AS total_sale
  FROM dtl d JOIN product p ON p.product_id = d.product_id
  GROUP BY d.product_id, year(d.tran_dt)
)
