SELECT product_id, sales_rank, total_sale,
       CAST((2 * CAST((ahead + total_sale) * 100 AS HUGEINT) * 100 * 100 + CAST(grand * 100 AS HUGEINT))
            // (2 * CAST(grand * 100 AS HUGEINT)) AS DOUBLE) / 100 AS cumulative_percentage
FROM (
  SELECT product_id, total_sale,
         row_number() OVER (ORDER BY total_sale DESC, product_id) AS sales_rank,
         coalesce(sum(total_sale) OVER (ORDER BY total_sale DESC, product_id
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS ahead,
         sum(total_sale) OVER () AS grand
  FROM (
    SELECT d.product_id, CAST(sum(d.amt) AS DECIMAL(28,2)) AS total_sale
    FROM dtl d JOIN product p ON p.product_id = d.product_id GROUP BY d.product_id
  )
) WHERE grand > 0 AND ahead < 0.8 * grand
