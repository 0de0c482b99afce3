SELECT member_id, last_visit, CAST(since AS INTEGER) AS days_since_last,
       CAST((2 * total * 100 + gaps) // (2 * gaps) AS DOUBLE) / 100 AS average_interpurchase_interval
FROM (
  SELECT member_id, max(tran_dt) AS last_visit, count(*) - 1 AS gaps,
         date_diff('day', min(tran_dt), max(tran_dt)) AS total,
         date_diff('day', max(tran_dt), DATE '2024-01-01') AS since
  FROM hdr WHERE tran_dt <= DATE '2024-01-01' GROUP BY member_id
) WHERE gaps > 0 AND since * gaps > 2 * total
