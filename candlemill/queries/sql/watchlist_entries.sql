SELECT DISTINCT list_id, sym FROM watchlists WHERE sym IS NOT NULL
