-- standalone: products numbered by file position with a typed price.
SELECT line_no AS product_id, description,
       CASE WHEN regexp_full_match(price, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(price AS DECIMAL(18,4)) END AS price,
       category
FROM product_list
