-- Frames use one kind of quote throughout, which is all that this statement allows for.
WITH texts AS (
    SELECT *, if(contains(value, '"'), value, replace(value, '''', '"')) AS text FROM feed_frames
),
arrays AS (SELECT *, TRY_CAST(TRY_CAST(text AS JSON) AS JSON[]) AS items FROM texts)
SELECT frame_id, conn_id, received_at, value,
    CASE WHEN len(items) = len([item FOR item IN items IF json_type(item) = 'OBJECT']) THEN items
    END AS objects
FROM arrays
