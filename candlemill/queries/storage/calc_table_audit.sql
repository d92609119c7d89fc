SELECT sym,
    count(*) FILTER (outcome = 'kept') AS n_current,
    count(*) FILTER (newest IS NULL OR s > newest) AS n_pending,
    count(*) FILTER (outcome = 'inserted' AND s < newest) AS n_missed,
    count(*) FILTER (outcome = 'updated') AS n_outdated,
    0::BIGINT AS n_orphaned,
    min(s) FILTER (outcome <> 'kept' AND s <= newest) AS repair_from
FROM merge_new_bars
LEFT JOIN stored_extent USING (sym)
GROUP BY sym
