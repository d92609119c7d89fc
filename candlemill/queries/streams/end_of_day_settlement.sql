SELECT * FROM backfill_from_frames QUALIFY count(*) OVER (PARTITION BY sym) >= 29
