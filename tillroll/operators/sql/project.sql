SELECT tranId, product_id, qty, amt FROM lines
