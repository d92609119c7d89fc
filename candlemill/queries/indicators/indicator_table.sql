SELECT {calc_columns} FROM history_indicators
