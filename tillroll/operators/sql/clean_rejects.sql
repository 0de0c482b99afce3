-- standalone: raw lines that cleaning drops, with the first reason.
SELECT * FROM (
  SELECT *,
    CASE
      WHEN start IS NULL OR tranId IS NULL OR description IS NULL OR category IS NULL OR store_name IS NULL
        OR qty IS NULL OR price IS NULL OR fs_name IS NULL OR ls_name IS NULL OR member_id IS NULL
        OR product_id IS NULL OR store_id IS NULL THEN 'null_field'
      WHEN NOT regexp_full_match(start, '[0-9]{2}-[0-9]{2}-[0-9]{4}') OR try_strptime(start, '%d-%m-%Y') IS NULL THEN 'bad_date'
      WHEN NOT regexp_full_match(qty, '-?[0-9]+(\.0+)?') OR TRY_CAST(regexp_extract(qty, '^-?[0-9]+') AS INTEGER) IS NULL
        OR NOT regexp_full_match(price, '-?[0-9]+(\.[0-9]+)?') OR TRY_CAST(price AS DECIMAL(18,4)) IS NULL
        OR NOT regexp_full_match(member_id, '-?[0-9]+(\.0+)?') OR TRY_CAST(regexp_extract(member_id, '^-?[0-9]+') AS BIGINT) IS NULL
        OR NOT regexp_full_match(product_id, '-?[0-9]+(\.0+)?') OR TRY_CAST(regexp_extract(product_id, '^-?[0-9]+') AS BIGINT) IS NULL
        OR NOT regexp_full_match(store_id, '-?[0-9]+(\.0+)?') OR TRY_CAST(regexp_extract(store_id, '^-?[0-9]+') AS BIGINT) IS NULL
        THEN 'bad_number'
    END AS reason
  FROM pos_history
) WHERE reason IS NOT NULL
