SELECT s, o, h, l, c, sym FROM new_bars WHERE {is_complete} {greatest_version}
