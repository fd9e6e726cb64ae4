-- uses: warehouse
-- Distinct (venue, city) pairs with the first match id seen there.
SELECT venue_name, city, first_match_id FROM dim_venue
