SELECT DISTINCT * FROM trade_ticks WHERE sym IS NOT NULL AND ts IS NOT NULL AND isfinite(price)
