SELECT l.year, l.line_amt, CAST(coalesce(d.detail_amt, 0) AS DECIMAL(28,2)) AS detail_amt,
       CAST(l.line_amt - coalesce(d.detail_amt, 0) AS DECIMAL(29,2)) AS gap
FROM (SELECT CAST(year(tran_dt) AS INTEGER) AS year, CAST(sum(amt) AS DECIMAL(28,2)) AS line_amt
      FROM lines GROUP BY year(tran_dt)) l
LEFT JOIN (SELECT CAST(year(tran_dt) AS INTEGER) AS year, CAST(sum(amt) AS DECIMAL(28,2)) AS detail_amt
           FROM dtl GROUP BY year(tran_dt)) d ON d.year = l.year
