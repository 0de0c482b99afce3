SELECT CAST(sum(amt) AS DECIMAL(28,2)) AS total_sale FROM dtl
