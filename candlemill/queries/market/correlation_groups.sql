WITH RECURSIVE links AS (
    SELECT unnest([sym_a, sym_b]) AS near, unnest([sym_b, sym_a]) AS far
    FROM watchlist_correlations
    WHERE correlation >= 0.7
),
reached AS (
    SELECT sym, sym AS member FROM watchlist_entries
    UNION
    SELECT sym, far FROM reached JOIN links ON near = member
)
SELECT sym, min(member) AS group_sym, count(*) AS group_size FROM reached GROUP BY sym
