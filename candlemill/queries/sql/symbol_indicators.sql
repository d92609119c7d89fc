-- The standard indicators over the enclosing table `bars`, with one series per symbol.
WITH series AS (SELECT *, sym AS series_id, {standard_periods} FROM bars)
SELECT * FROM ({series_indicators})
