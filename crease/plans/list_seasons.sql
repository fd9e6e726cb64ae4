-- uses: warehouse
-- Seasons present in the match dimension.
SELECT DISTINCT season FROM dim_match
