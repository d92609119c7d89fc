SELECT {tick_bar_columns} FROM clean_ticks GROUP BY ALL
