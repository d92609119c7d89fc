SELECT s, if(isnan(COLUMNS('^[ohlc]$')), NULL, COLUMNS('^[ohlc]$')) AS '\0', sym
FROM (SELECT * FROM raw_bars UNION ALL BY NAME SELECT * FROM new_bars)
