SELECT
    * EXCLUDE (id_x, id_y, received_at_x, received_at_y),
    greatest(received_at_x, received_at_y) AS paired_at
FROM traced_pairs
