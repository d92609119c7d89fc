WITH bars AS (SELECT * FROM stream_ohlc_bars)
SELECT {calc_columns} FROM ({symbol_indicators}) WHERE series_length >= 29
