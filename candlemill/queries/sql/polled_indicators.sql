WITH bars AS (SELECT * FROM accepted_polled_bars)
SELECT * FROM ({symbol_indicators}) WHERE series_length >= 29
