SELECT * EXCLUDE (id_x, id_y, received_at_x, received_at_y) FROM traced_pairs
