SELECT s, o, h, l, c, sym FROM feed_events WHERE kind = 'bar'
