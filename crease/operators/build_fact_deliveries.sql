-- uses: warehouse
-- Every landed ball of a known match, names resolved.
SELECT * FROM fact
