-- uses: warehouse
-- Landed ball rows, typed, with flags and phase.
SELECT * FROM d_read
