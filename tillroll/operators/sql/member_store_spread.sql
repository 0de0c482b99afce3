SELECT member_id, count(*) AS stores,
       arg_min(store_id, (-n, store_id)) AS home_store_id,
       sum(n) AS baskets,
       CAST((2 * max(n) * 1000 + sum(n)) // (2 * sum(n)) AS DOUBLE) / 1000 AS home_share
FROM (SELECT member_id, store_id, count(*) AS n FROM hdr GROUP BY member_id, store_id)
GROUP BY member_id
