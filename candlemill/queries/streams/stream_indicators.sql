SELECT {calc_columns} FROM polled_indicators
