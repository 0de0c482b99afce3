SELECT d.member_id, d.fs_name AS dim_fs_name, d.ls_name AS dim_ls_name,
       l.list_fs_name, l.list_ls_name
FROM member d LEFT JOIN (
  SELECT line_no + 1000 AS member_id,
    array_to_string(list_transform(string_split(lower(fs_name), ' '), lambda w: upper(w[1]) || w[2:]), ' ') AS list_fs_name,
    array_to_string(list_transform(string_split(lower(ls_name), ' '), lambda w: upper(w[1]) || w[2:]), ' ') AS list_ls_name
  FROM shopper_names
) l ON l.member_id = d.member_id
WHERE l.member_id IS NULL OR NOT coalesce(d.fs_name = l.list_fs_name, false)
   OR NOT coalesce(d.ls_name = l.list_ls_name, false)
