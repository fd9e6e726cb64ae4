-- uses: warehouse
-- One row per match id, first landed row winning, names resolved.
SELECT * FROM dim_match
