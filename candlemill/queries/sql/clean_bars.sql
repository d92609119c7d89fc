SELECT s, o, h, l, c, sym FROM raw_bars WHERE {is_complete} {greatest_version}
