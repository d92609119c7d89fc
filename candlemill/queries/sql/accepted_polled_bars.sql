WITH delivered AS (SELECT s, o, h, l, c, sym, polled_at AS poll FROM new_bars)
{accepted_by_poll}
