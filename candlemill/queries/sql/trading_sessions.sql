SELECT trade_date, open_minute, close_minute
FROM exchange_calendar
WHERE trade_date IS NOT NULL
QUALIFY entry_id = max(entry_id) OVER (PARTITION BY trade_date) AND open_minute < close_minute
