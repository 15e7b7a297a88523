SELECT table_name, key_name, row_id, copies, first_row_id FROM shared_keys
