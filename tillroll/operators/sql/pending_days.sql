SELECT CAST(d AS DATE) AS day
FROM params, LATERAL (SELECT unnest(generate_series(params.as_of, params.feed_end, INTERVAL 1 DAY)) AS d)
WHERE params.as_of <= params.feed_end
