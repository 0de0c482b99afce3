-- standalone: raw lines that occur more than once.
SELECT *, count(*) AS copies FROM pos_history GROUP BY ALL HAVING count(*) >= 2
