-- The enclosing table `delivered` as the database's columns hold it.
SELECT to_timestamp(floor(epoch(s))) AS s,
    if(isfinite(COLUMNS('^[ohlc]$')), COLUMNS('^[ohlc]$'), NULL) AS '\0', sym
FROM delivered
WHERE sym IS NULL OR (length(sym) <= 50 AND NOT regexp_matches(sym, '[^\x00-\xFF]'))
