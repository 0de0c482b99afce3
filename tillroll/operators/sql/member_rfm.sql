SELECT h.member_id, max(h.tran_dt) AS last_visit,
       CAST(date_diff('day', max(h.tran_dt), (SELECT as_of FROM params)) AS INTEGER) AS recency_days,
       count(*) AS frequency,
       CAST(coalesce(sum(b.basket_amt), 0) AS DECIMAL(28,2)) AS monetary
FROM hdr h
LEFT JOIN (SELECT tranId, sum(amt) AS basket_amt FROM dtl GROUP BY tranId) b ON b.tranId = h.tranId
WHERE h.tran_dt <= (SELECT as_of FROM params)
GROUP BY h.member_id
