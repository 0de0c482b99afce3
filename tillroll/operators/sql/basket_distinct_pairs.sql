SELECT d1.tranId, d1.product_id AS product1, d2.product_id AS product2
FROM dtl d1 JOIN dtl d2 ON d1.tranId = d2.tranId AND d1.product_id <> d2.product_id
