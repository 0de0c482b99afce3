-- standalone: raw lines by the layout of their date text.
SELECT CASE
         WHEN start IS NULL THEN 'missing'
         WHEN regexp_full_match(start, '[0-9]{2}-[0-9]{2}-[0-9]{4}') AND try_strptime(start, '%d-%m-%Y') IS NOT NULL THEN 'day_first'
         WHEN regexp_full_match(start, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(start, '%Y-%m-%d') IS NOT NULL THEN 'iso'
         ELSE 'other' END AS date_format,
       count(*) AS lines
FROM pos_history GROUP BY 1
