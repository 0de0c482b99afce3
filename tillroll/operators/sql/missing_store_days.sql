SELECT s.store_id, CAST(d.day AS DATE) AS day
FROM (SELECT store_id, min(tran_dt) AS f, max(tran_dt) AS l FROM hdr GROUP BY store_id) s,
     LATERAL (SELECT unnest(generate_series(s.f, s.l, INTERVAL 1 DAY)) AS day) d
WHERE NOT EXISTS (SELECT 1 FROM hdr h WHERE h.store_id = s.store_id AND h.tran_dt = CAST(d.day AS DATE))
