ORDER BY received_at, frame_id, pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
