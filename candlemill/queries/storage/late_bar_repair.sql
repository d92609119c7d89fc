WITH versions AS (
    SELECT * FROM clean_bars
    UNION ALL
    SELECT b.* FROM clean_new_bars AS b JOIN stored_extent USING (sym) WHERE s <= newest
),
bars AS (SELECT * FROM versions {greatest_version})
SELECT {calc_columns} FROM ({symbol_indicators})
