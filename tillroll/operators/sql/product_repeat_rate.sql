SELECT product_id, count(*) AS buyers, count(*) FILTER (WHERE n >= 2) AS repeat_buyers,
       CAST((2 * count(*) FILTER (WHERE n >= 2) * 1000 + count(*)) // (2 * count(*)) AS DOUBLE) / 1000 AS repeat_rate
FROM (
  SELECT d.product_id, h.member_id, count(*) AS n
  FROM dtl d JOIN hdr h ON h.tranId = d.tranId GROUP BY d.product_id, h.member_id
) GROUP BY product_id
