-- standalone: distinct raw lines.
SELECT DISTINCT * FROM pos_history
