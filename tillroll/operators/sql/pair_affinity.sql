SELECT c.product1, c.product2, c.product1 || '_' || c.product2 AS combination_pair,
       c.combo_count, n.product1_count,
       CAST((2 * c.combo_count * 1000 + n.product1_count) // (2 * n.product1_count) AS DOUBLE) / 1000 AS affinity_score
FROM (
  SELECT d1.product_id AS product1, d2.product_id AS product2, count(*) AS combo_count
  FROM dtl d1 JOIN dtl d2 ON d1.tranId = d2.tranId AND d1.product_id <> d2.product_id
  GROUP BY d1.product_id, d2.product_id
) c JOIN (SELECT product_id, count(*) AS product1_count FROM dtl GROUP BY product_id) n
  ON n.product_id = c.product1
