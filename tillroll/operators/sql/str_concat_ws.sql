-- standalone: display names, null parts skipped.
SELECT line_no, concat_ws(' ', fs_name, ls_name) AS display_name FROM shopper_names
