SELECT * EXCLUDE (received_at_x, received_at_y) FROM traced_pairs
