-- standalone: title-cased list names.
SELECT line_no,
  array_to_string(list_transform(string_split(lower(fs_name), ' '), lambda w: upper(w[1]) || w[2:]), ' ') AS fs_name,
  array_to_string(list_transform(string_split(lower(ls_name), ' '), lambda w: upper(w[1]) || w[2:]), ' ') AS ls_name
FROM shopper_names
