-- standalone: distinct day texts with their strict day-first date.
SELECT start, CASE WHEN regexp_full_match(start, '[0-9]{2}-[0-9]{2}-[0-9]{4}')
                   THEN CAST(try_strptime(start, '%d-%m-%Y') AS DATE) END AS tran_dt
FROM (SELECT DISTINCT start FROM pos_history)
