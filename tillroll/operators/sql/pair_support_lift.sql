SELECT c.a AS product_a, c.b AS product_b, c.both, na.n AS count_a, nb.n AS count_b,
       c.both / t.total AS support, c.both / na.n AS confidence_ab, c.both / nb.n AS confidence_ba,
       (c.both * t.total) / (na.n * nb.n) AS lift
FROM (
  SELECT d1.product_id AS a, d2.product_id AS b, count(*) AS both
  FROM dtl d1 JOIN dtl d2 ON d1.tranId = d2.tranId AND d1.product_id < d2.product_id
  GROUP BY d1.product_id, d2.product_id
) c JOIN (SELECT product_id, count(*) AS n FROM dtl GROUP BY product_id) na ON na.product_id = c.a
JOIN (SELECT product_id, count(*) AS n FROM dtl GROUP BY product_id) nb ON nb.product_id = c.b,
(SELECT count(DISTINCT tranId) AS total FROM dtl) t
