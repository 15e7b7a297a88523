SELECT table_name, row_id, column_name FROM missing_values
