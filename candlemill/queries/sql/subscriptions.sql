SELECT DISTINCT conn_id, entry[3:] AS sym
FROM (SELECT conn_id, trim(unnest(string_split(channels, ',')), ' ') AS entry FROM feed_connections)
WHERE starts_with(entry, 'A.')
