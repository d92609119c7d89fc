SELECT frame_id, -1 AS pos, conn_id, 'malformed' AS reason, NULL::VARCHAR AS missing, value
FROM parsed_frames
WHERE objects IS NULL
UNION ALL
SELECT frame_id, pos, conn_id, kind,
    concat_ws(
        ',', if(s IS NULL, 's', NULL), if(o IS NULL, 'o', NULL), if(h IS NULL, 'h', NULL),
        if(l IS NULL, 'l', NULL), if(c IS NULL, 'c', NULL), if(sym IS NULL, 'sym', NULL)
    ),
    value
FROM feed_events
WHERE kind = 'incomplete'
