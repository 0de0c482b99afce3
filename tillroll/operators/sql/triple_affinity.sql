SELECT t.p1, t.p2, t.p3, t.p1 || '_' || t.p2 || '_' || t.p3 AS combination_pair_3,
       c.combo_count, t.triple_combo_count,
       CAST((2 * t.triple_combo_count * 1000 + c.combo_count) // (2 * c.combo_count) AS DOUBLE) / 1000 AS Affinity_score
FROM (
  SELECT d1.product_id AS p1, d2.product_id AS p2, d3.product_id AS p3, count(*) AS triple_combo_count
  FROM dtl d1 JOIN dtl d2 ON d1.tranId = d2.tranId JOIN dtl d3 ON d1.tranId = d3.tranId
  WHERE d1.product_id <> d2.product_id AND d1.product_id <> d3.product_id AND d2.product_id <> d3.product_id
  GROUP BY d1.product_id, d2.product_id, d3.product_id
) t JOIN (
  SELECT d1.product_id AS p1, d2.product_id AS p2, count(*) AS combo_count
  FROM dtl d1 JOIN dtl d2 ON d1.tranId = d2.tranId AND d1.product_id <> d2.product_id
  GROUP BY d1.product_id, d2.product_id
) c ON c.p1 = t.p1 AND c.p2 = t.p2
