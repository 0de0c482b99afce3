-- standalone: members numbered from 1001 by file position.
SELECT line_no + 1000 AS member_id, fs_name, ls_name FROM shopper_names
