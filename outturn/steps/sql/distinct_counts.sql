SELECT table_name, column_name, distinct_count FROM table_profile WHERE table_name <> 'gold'
