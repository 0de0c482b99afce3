SELECT d1.tranId, d1.product_id AS p1, d2.product_id AS p2, d3.product_id AS p3
FROM dtl d1 JOIN dtl d2 ON d1.tranId = d2.tranId JOIN dtl d3 ON d1.tranId = d3.tranId
WHERE d1.product_id <> d2.product_id AND d1.product_id <> d3.product_id AND d2.product_id <> d3.product_id
