, last AS (
  SELECT DISTINCT h.member_id, d.product_id FROM hdr h JOIN dtl d ON d.tranId = h.tranId
  WHERE h.tran_dt = (SELECT max(tran_dt) FROM hdr o WHERE o.member_id = h.member_id)
), pairs AS (
  SELECT a.product_id AS product1, b.product_id AS product2, count(*) AS combos
  FROM dtl a JOIN dtl b ON a.tranId = b.tranId AND a.product_id <> b.product_id GROUP BY 1, 2
), scores AS (
  SELECT l.member_id, p.product2 AS product_id, sum((2000 * p.combos + n.baskets) // (2 * n.baskets)) AS thousandths
  FROM last l JOIN pairs p ON p.product1 = l.product_id
  JOIN (SELECT product_id, count(*) AS baskets FROM dtl GROUP BY 1) n ON n.product_id = p.product1
  WHERE NOT EXISTS (SELECT 1 FROM last o WHERE o.member_id = l.member_id AND o.product_id = p.product2)
  GROUP BY 1, 2
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY member_id ORDER BY thousandths DESC, product_id) AS offer_rank FROM scores
)
SELECT member_id, offer_rank, product_id, description, CAST(thousandths AS DECIMAL(28,3)) / 1000 AS score
FROM ranked JOIN product USING (product_id) WHERE offer_rank <= 5
