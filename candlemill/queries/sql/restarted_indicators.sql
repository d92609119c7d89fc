-- The live rule over the enclosing table `bars`, for the bars that have a poll.
WITH continuous AS MATERIALIZED ({symbol_indicators}),
polls AS (
    SELECT sym, min(i) AS first_i, max(i) AS last_i, count(*) AS n
    FROM continuous
    WHERE poll IS NOT NULL
    GROUP BY sym, poll
),
series AS (
    SELECT s, h, l, c, b.sym, b.i >= first_i AS is_new, (b.sym, first_i) AS series_id,
        {standard_periods}
    FROM polls
    JOIN continuous AS b ON b.sym = polls.sym AND b.i BETWEEN first_i - n - 29 AND last_i
)
SELECT whole.* REPLACE (
    slice.EMA12 AS EMA12, slice.EMA26 AS EMA26, slice.MACD AS MACD, slice.Sig9 AS Sig9,
    slice.Diff AS Diff, slice.RSI AS RSI, slice.RSIOVERLINE AS RSIOVERLINE, slice.ATR AS ATR
)
FROM continuous AS whole
JOIN ({series_indicators}) AS slice ON slice.sym = whole.sym AND slice.s = whole.s AND slice.is_new
