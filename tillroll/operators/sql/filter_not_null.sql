-- standalone: raw lines with a member id.
SELECT * FROM pos_history WHERE member_id IS NOT NULL
