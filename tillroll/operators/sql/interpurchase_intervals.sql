SELECT member_id, previous_transaction, tran_dt,
       CAST(date_diff('day', previous_transaction, tran_dt) AS INTEGER) AS interpurchase_interval,
       -- mean rounded half up to 2 places on the exact value
       CAST((2 * sum(date_diff('day', previous_transaction, tran_dt)) OVER (PARTITION BY member_id) * 100
             + count(*) OVER (PARTITION BY member_id))
            // (2 * count(*) OVER (PARTITION BY member_id)) AS DOUBLE) / 100 AS average_interpurchase_interval
FROM (
  SELECT member_id, tran_dt, lag(tran_dt) OVER (PARTITION BY member_id ORDER BY tran_dt) AS previous_transaction
  FROM hdr
) WHERE previous_transaction IS NOT NULL
