WITH traded AS (
    SELECT *, (s AT TIME ZONE 'America/New_York')::DATE AS traded_on
    FROM unadjusted_bars WHERE {is_complete} {greatest_version}
),
splits AS (
    SELECT sym AS split_sym, effective_date, new_shares, old_shares
    FROM corporate_actions
    JOIN (SELECT sym, max(traded_on) AS last_date FROM traded GROUP BY sym) USING (sym)
    WHERE new_shares >= 1 AND old_shares >= 1 AND effective_date <= last_date
    QUALIFY action_id = max(action_id) OVER (PARTITION BY sym, effective_date)
),
factored AS (
    SELECT s, o, h, l, c, sym, coalesce(product(new_shares) / product(old_shares), 1) AS f
    FROM traded
    LEFT JOIN splits ON split_sym = sym AND effective_date > traded_on
    GROUP BY ALL
),
bars AS (
    SELECT s, o / f AS o, h / f AS h, l / f AS l, c / f AS c, sym, f AS split_factor FROM factored
)
SELECT {calc_columns}, split_factor FROM ({symbol_indicators})
