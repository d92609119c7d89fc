WITH weeks AS (
    SELECT DISTINCT setting_id, sym, date_trunc('week', {utc_date})::DATE AS week_start
    FROM bars_per_macd_setting
    QUALIFY week_start > min(week_start) OVER (PARTITION BY sym)
),
dated AS (
    SELECT setting_id, sym, profit AS made,
        date_trunc('week', entry_s AT TIME ZONE 'UTC') AS entered,
        date_trunc('week', exit_s AT TIME ZONE 'UTC') AS exited
    FROM finished_trades
)
SELECT sym, week_start, setting_id,
    round(coalesce(sum(made) FILTER (exited < week_start), 0), 6) AS past_profit,
    count(*) FILTER (entered = week_start AND exited = week_start) AS n_trades,
    coalesce(sum(made) FILTER (entered = week_start AND exited = week_start), 0) AS profit
FROM weeks
LEFT JOIN dated USING (setting_id, sym)
GROUP BY sym, week_start, setting_id
QUALIFY row_number() OVER (PARTITION BY sym, week_start ORDER BY past_profit DESC, setting_id) = 1
