-- uses: live
-- The current ball table of the live feed.
SELECT * FROM live_balls
