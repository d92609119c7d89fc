WITH bars AS (SELECT * FROM stream_ingest {greatest_version})
SELECT {calc_columns} FROM ({symbol_indicators})
