SELECT tick_id, t.sym, ts, price, b.s AS bar_s, MACD, RSI, BBandUp, BBandDown, ATR
FROM clean_ticks AS t
ASOF LEFT JOIN indicator_table AS b ON b.sym = t.sym AND b.s + INTERVAL 1 SECOND <= t.ts
