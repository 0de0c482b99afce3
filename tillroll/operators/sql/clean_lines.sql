SELECT tran_dt, tranId, description, category, store_name, qty, price, fs_name, ls_name,
       member_id, product_id, store_id, member_name, amt
FROM lines
