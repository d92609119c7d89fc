coalesce(
    s IS NOT NULL AND sym IS NOT NULL
    AND isfinite(o) AND isfinite(h) AND isfinite(l) AND isfinite(c),
    false
)
