SELECT CAST(year(f.cohort) AS INTEGER) AS cohort_year, CAST(month(f.cohort) AS INTEGER) AS cohort_month,
       CAST(date_diff('month', f.cohort, date_trunc('month', h.tran_dt)) AS INTEGER) AS months_since,
       (SELECT count(*) FROM (SELECT member_id, date_trunc('month', min(tran_dt)) AS c FROM hdr GROUP BY member_id) s
        WHERE s.c = f.cohort) AS cohort_size,
       count(DISTINCT h.member_id) AS active_members
FROM hdr h JOIN (SELECT member_id, date_trunc('month', min(tran_dt)) AS cohort FROM hdr GROUP BY member_id) f
  ON f.member_id = h.member_id
GROUP BY f.cohort, date_trunc('month', h.tran_dt)
