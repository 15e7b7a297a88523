SELECT table_name, row_id, column_name, missing_value FROM dangling_references
