WITH unnested AS (
    SELECT * EXCLUDE (objects), generate_subscripts(objects, 1)::INT - 1 AS pos,
        unnest(objects) AS event
    FROM parsed_frames
),
typed AS (
    SELECT * EXCLUDE (event),
        CASE WHEN json_type(event, 's') IN ('BIGINT', 'UBIGINT')
            THEN epoch_ms(TRY_CAST(event -> 's' AS BIGINT)) AT TIME ZONE 'UTC'
        END AS s,
        TRY_CAST((event -> 'o')::VARCHAR AS DOUBLE) AS o,
        TRY_CAST((event -> 'h')::VARCHAR AS DOUBLE) AS h,
        TRY_CAST((event -> 'l')::VARCHAR AS DOUBLE) AS l,
        TRY_CAST((event -> 'c')::VARCHAR AS DOUBLE) AS c,
        CASE WHEN json_type(event, 'sym') = 'VARCHAR' THEN event ->> 'sym' END AS sym
    FROM unnested
)
SELECT *,
    CASE WHEN {is_complete} THEN 'bar'
        WHEN s IS NULL AND sym IS NULL AND coalesce(o, h, l, c) IS NULL THEN 'control'
        ELSE 'incomplete'
    END AS kind
FROM typed
