WITH bars AS (
    SELECT *, NULL AS poll FROM clean_bars
    UNION ALL
    SELECT b.*, 1
    FROM clean_new_bars AS b
    JOIN stored_extent USING (sym)
    WHERE n_stored >= 29 AND s > newest
)
SELECT {calc_columns} FROM ({restarted_indicators})
