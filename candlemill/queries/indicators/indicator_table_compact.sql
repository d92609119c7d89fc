SELECT * EXCLUDE (TR, TR14, PDMI14, NDMI14) FROM indicator_table
