WITH merged AS (
    SELECT * FROM (SELECT * FROM clean_bars UNION SELECT * FROM clean_new_bars) {greatest_version}
)
SELECT m.*,
    CASE WHEN b.s IS NULL THEN 'inserted'
        WHEN (m.o, m.h, m.l, m.c) = (b.o, b.h, b.l, b.c) THEN 'kept'
        ELSE 'updated'
    END AS outcome
FROM merged AS m
LEFT JOIN clean_bars AS b USING (sym, s)
