, bc AS (SELECT DISTINCT d.tranId, p.category FROM dtl d JOIN product p ON p.product_id = d.product_id)
SELECT c.category1, c.category2, c.combo_count, n.category1_count,
       CAST((2 * c.combo_count * 1000 + n.category1_count) // (2 * n.category1_count) AS DOUBLE) / 1000 AS affinity_score
FROM (
  SELECT b1.category AS category1, b2.category AS category2, count(*) AS combo_count
  FROM bc b1 JOIN bc b2 ON b1.tranId = b2.tranId AND b1.category <> b2.category
  GROUP BY b1.category, b2.category
) c JOIN (SELECT category, count(*) AS category1_count FROM bc GROUP BY category) n ON n.category = c.category1
