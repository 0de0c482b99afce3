SELECT products_in_basket, baskets,
       CAST((2 * baskets * 10000 + sum(baskets) OVER ()) // (2 * sum(baskets) OVER ()) AS DOUBLE) / 10000 AS share
FROM (
  SELECT n AS products_in_basket, count(*) AS baskets
  FROM (SELECT tranId, count(*) AS n FROM dtl GROUP BY tranId) GROUP BY n
)
