-- The rows of the enclosing table `delivered` that are later than all of earlier polls.
SELECT *
FROM delivered
WHERE {is_complete}
QUALIFY row_number() OVER (PARTITION BY poll, sym, s ORDER BY o DESC, h DESC, l DESC, c DESC) = 1
    AND coalesce(
        s > max(s) OVER (PARTITION BY sym ORDER BY poll RANGE UNBOUNDED PRECEDING EXCLUDE GROUP),
        true
    )
