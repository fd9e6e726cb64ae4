-- uses: warehouse
-- Venue dimension with the latest register attributes of the same name and city.
, latest AS (
  SELECT venue_name, city, arg_max({'country': country, 'capacity': capacity, 'pitch_type': pitch_type,
                                    'updated_at': updated_at},
                                   (updated_at, country, capacity, pitch_type)) AS p
  FROM venue_register GROUP BY venue_name, city)
SELECT d.venue_name, d.city, l.p.country AS country, l.p.capacity AS capacity, l.p.pitch_type AS pitch_type,
       l.p.updated_at AS updated_at
FROM dim_venue d LEFT JOIN latest l ON d.venue_name = l.venue_name AND d.city IS NOT DISTINCT FROM l.city
