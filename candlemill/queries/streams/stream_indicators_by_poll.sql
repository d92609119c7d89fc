WITH bars AS (SELECT s, o, h, l, c, sym, released_at AS poll FROM stream_warmup)
SELECT {calc_columns} FROM ({restarted_indicators})
