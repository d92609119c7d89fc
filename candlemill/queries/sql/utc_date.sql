CAST(s AT TIME ZONE 'UTC' AS DATE)
