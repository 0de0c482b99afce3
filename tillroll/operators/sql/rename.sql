-- standalone: the raw lines with the day column renamed.
SELECT start AS tran_text, tranId, description, category, store_name, qty, price, fs_name, ls_name,
       member_id, product_id, store_id FROM pos_history
