-- The trades that follow the reversals of the enclosing table `sided`.
SELECT signal.series_id, signal.sym, fill.s AS entry_s, fill.o AS entry_price,
    lead(fill.s) OVER in_time AS exit_s,
    lead(fill.o) OVER in_time AS exit_price,
    exit_price - entry_price AS profit,
    lead(fill.i) OVER in_time - fill.i AS bars_held
FROM ({reversals}) AS signal
JOIN sided AS fill ON fill.series_id = signal.series_id AND fill.i = signal.i + 1
WINDOW in_time AS (PARTITION BY signal.series_id ORDER BY signal.i)
QUALIFY signal.direction = 'up'
