WITH bars AS (SELECT s, o, h, l, c, sym FROM resample_bars WHERE width_seconds = 86400)
SELECT {calc_columns} FROM ({symbol_indicators})
