SELECT table_name, column_name, null_count FROM table_profile WHERE table_name <> 'gold'
