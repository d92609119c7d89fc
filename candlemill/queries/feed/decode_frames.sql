SELECT frame_id, pos, kind, s, o, h, l, c, sym FROM feed_events
