SELECT c.store_id, c.product1, c.product2, c.combo_count, n.product1_count,
       CAST((2 * c.combo_count * 1000 + n.product1_count) // (2 * n.product1_count) AS DOUBLE) / 1000 AS affinity_score
FROM (
  SELECT h.store_id, d1.product_id AS product1, d2.product_id AS product2, count(*) AS combo_count
  FROM dtl d1 JOIN dtl d2 ON d1.tranId = d2.tranId AND d1.product_id <> d2.product_id
  JOIN hdr h ON h.tranId = d1.tranId
  GROUP BY h.store_id, d1.product_id, d2.product_id
) c JOIN (
  SELECT h.store_id, d.product_id, count(*) AS product1_count FROM dtl d JOIN hdr h ON h.tranId = d.tranId
  GROUP BY h.store_id, d.product_id
) n ON n.store_id = c.store_id AND n.product_id = c.product1
