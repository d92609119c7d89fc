WITH bars AS (
    SELECT * FROM clean_bars QUALIFY row_number() OVER (PARTITION BY sym ORDER BY s DESC) <= 100
)
SELECT {calc_columns} FROM ({symbol_indicators}) WHERE series_length >= 29
