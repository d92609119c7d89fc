WITH delivered AS (
    SELECT *, '-infinity'::TIMESTAMPTZ AS poll FROM clean_bars
    UNION ALL
    SELECT s, o, h, l, c, sym, polled_at FROM new_bars
),
bars AS ({accepted_by_poll})
SELECT {calc_columns} FROM ({symbol_indicators}) WHERE isfinite(poll) AND series_length >= 29
