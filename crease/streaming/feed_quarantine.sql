-- uses: live
-- Malformed live events, one row per event id, with the first rule failed.
SELECT event_id, min({'m': match_id, 'i': inning, 'o': "over", 'b': ball, 'r': reason}).m AS match_id,
       min({'m': match_id, 'i': inning, 'o': "over", 'b': ball, 'r': reason}).i AS inning,
       min({'m': match_id, 'i': inning, 'o': "over", 'b': ball, 'r': reason}).o AS "over",
       min({'m': match_id, 'i': inning, 'o': "over", 'b': ball, 'r': reason}).b AS ball,
       min({'m': match_id, 'i': inning, 'o': "over", 'b': ball, 'r': reason}).r AS reason,
       min(received_ts) AS first_received_ts
FROM classified WHERE reason IS NOT NULL GROUP BY event_id
