-- All indicators over the enclosing table `series`: bars with a series_id and the periods.
WITH RECURSIVE placed AS MATERIALIZED (
    SELECT *,
        row_number() OVER (ORDER BY series_id, s) AS bar_id,
        row_number() OVER in_time - 1 AS i,
        lag(c) OVER in_time AS pc,
        h - lag(h) OVER in_time AS up,
        lag(l) OVER in_time - l AS down,
        avg(c) OVER band AS band_mean,
        stddev_samp(c) OVER band AS band_deviation
    FROM series
    WINDOW in_time AS (PARTITION BY series_id ORDER BY s),
        band AS (PARTITION BY series_id ORDER BY s ROWS (band_window - 1) PRECEDING)
),
moves AS MATERIALIZED (
    SELECT bar_id, i, c, dmi_period AS p,
        2 / (fast_span + 1) AS a_fast,
        2 / (slow_span + 1) AS a_slow,
        2 / (signal_span + 1) AS a_signal,
        2 / (atr_span + 1) AS a_range,
        (rsi_period - 1) / rsi_period AS fade,
        greatest(c - pc, 0) AS gain,
        greatest(pc - c, 0) AS loss,
        CASE WHEN i > 0 THEN greatest(h - l, abs(h - pc), abs(l - pc)) END AS TR,
        CASE WHEN up > 0 AND up > down THEN up ELSE 0 END AS plus_dm,
        CASE WHEN down > 0 AND down > up THEN down ELSE 0 END AS minus_dm
    FROM placed
),
running AS (
    SELECT bar_id, c AS fast, c AS slow, 0::DOUBLE AS signal, gain AS gains, loss AS losses,
        1::DOUBLE AS weights, TR AS ATR, 0::DOUBLE AS ranges, plus_dm AS pluses, minus_dm AS minuses
    FROM moves
    WHERE i = 0
    UNION ALL
    SELECT m.bar_id,
        (1 - a_fast) * fast + a_fast * c AS new_fast,
        (1 - a_slow) * slow + a_slow * c AS new_slow,
        (1 - a_signal) * signal + a_signal
            * (round_even(new_fast * 1000, 0) / 1000 - round_even(new_slow * 1000, 0) / 1000),
        fade * gains + gain,
        fade * losses + loss,
        fade * weights + 1,
        coalesce((1 - a_range) * r.ATR + a_range * TR, TR),
        ranges - CASE WHEN i > p THEN ranges / p ELSE 0 END + TR,
        pluses - CASE WHEN i > p THEN pluses / p ELSE 0 END + plus_dm,
        minuses - CASE WHEN i > p THEN minuses / p ELSE 0 END + minus_dm
    FROM running AS r
    JOIN moves AS m ON m.bar_id = r.bar_id + 1 AND m.i > 0
),
derived AS MATERIALIZED (
    SELECT b.*, TR, r.ATR, plus_dm, minus_dm, p,
        round_even(fast * 1000, 0) / 1000 AS EMA12,
        round_even(slow * 1000, 0) / 1000 AS EMA26,
        round_even(signal * 1000, 0) / 1000 AS Sig9,
        CASE WHEN b.i >= rsi_period - 1 THEN gains / weights END AS avg_gain,
        CASE WHEN b.i >= rsi_period - 1 THEN losses / weights END AS avg_loss,
        100 * avg_gain / nullif(avg_gain + avg_loss, 0) AS RSI,
        CASE WHEN b.i >= band_window - 1 THEN band_mean END AS BBandBasis,
        CASE WHEN b.i >= band_window - 1 THEN band_deviation END AS deviation,
        CASE WHEN b.i >= p THEN ranges END AS TR14,
        CASE WHEN b.i >= p THEN pluses ELSE plus_dm END AS PDMI14,
        CASE WHEN b.i >= p THEN minuses ELSE minus_dm END AS NDMI14,
        100 * PDMI14 / nullif(TR14, 0) AS PDI14,
        100 * NDMI14 / nullif(TR14, 0) AS NDI14,
        abs(PDI14 - NDI14) AS DI14Diff,
        PDI14 + NDI14 AS DI14Sum,
        100 * DI14Diff / nullif(DI14Sum, 0) AS DX
    FROM placed AS b
    JOIN moves USING (bar_id)
    JOIN running AS r USING (bar_id)
),
trend AS (
    SELECT max(bar_id) FILTER (i = 2 * p - 1) AS bar_id, avg(DX) AS ADX
    FROM derived
    WHERE i BETWEEN p AND 2 * p
    GROUP BY series_id
    UNION ALL
    SELECT d.bar_id, ((p - 1) * t.ADX + DX) / p
    FROM trend AS t
    JOIN derived AS d ON d.bar_id = t.bar_id + 1 AND d.i > 0
)
SELECT d.*, t.ADX,
    EMA12 - EMA26 AS MACD,
    EMA12 - EMA26 - Sig9 AS Diff,
    CASE WHEN d.RSI <= 30 THEN 1 WHEN d.RSI >= 70 THEN 2 ELSE 0 END::DOUBLE AS RSIOVERLINE,
    BBandBasis + band_width * deviation AS BBandUp,
    BBandBasis - band_width * deviation AS BBandDown,
    count(*) OVER (PARTITION BY series_id) AS series_length
FROM derived AS d
LEFT JOIN trend AS t USING (bar_id)
