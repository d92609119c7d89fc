WITH balances AS (
    SELECT *, sum(profit) OVER (PARTITION BY series_id ORDER BY entry_s) AS balance
    FROM finished_trades
),
falls AS (
    SELECT *,
        greatest(max(balance) OVER (PARTITION BY series_id ORDER BY entry_s), 0) - balance AS fall
    FROM balances
)
SELECT setting_id, sym, count(profit) AS n_trades, count(*) FILTER (profit > 0) AS n_wins,
    coalesce(sum(profit), 0) AS total_profit, coalesce(max(fall), 0) AS max_drawdown
FROM (SELECT DISTINCT setting_id, sym FROM bars_per_macd_setting)
LEFT JOIN falls USING (setting_id, sym)
GROUP BY ALL
