SELECT sym, trade_date, "close" / lag("close") OVER by_date - 1 AS day_return
FROM daily_open_close
WINDOW by_date AS (PARTITION BY sym ORDER BY trade_date)
QUALIFY "close" > 0 AND lag("close") OVER by_date > 0
