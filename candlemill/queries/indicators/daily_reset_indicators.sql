WITH series AS (
    SELECT *, {utc_date} AS trade_date, (sym, trade_date) AS series_id, {standard_periods}
    FROM clean_bars
)
SELECT trade_date, {calc_columns} FROM ({series_indicators})
