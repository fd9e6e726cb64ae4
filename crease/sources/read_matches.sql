-- uses: warehouse
-- Landed match rows, typed, tokens as null.
SELECT * FROM m_read
