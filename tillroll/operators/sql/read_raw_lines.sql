-- standalone: the history as written, empty text read back as null.
SELECT nullif(start, '') AS start, nullif(tranId, '') AS tranId, nullif(description, '') AS description,
       nullif(category, '') AS category, nullif(store_name, '') AS store_name, nullif(qty, '') AS qty,
       nullif(price, '') AS price, nullif(fs_name, '') AS fs_name, nullif(ls_name, '') AS ls_name,
       nullif(member_id, '') AS member_id, nullif(product_id, '') AS product_id, nullif(store_id, '') AS store_id
FROM pos_history
