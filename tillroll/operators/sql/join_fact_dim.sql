SELECT d.product_id, d.tranId, d.qty, d.amt, d.tran_dt, p.description, p.category
FROM dtl d JOIN product p ON p.product_id = d.product_id
