WITH bars AS (SELECT * FROM clean_bars)
SELECT * FROM ({symbol_indicators})
