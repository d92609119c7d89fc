SELECT * FROM raw_bars SEMI JOIN watchlists USING (sym)
