-- Leads, fastest laps, pit visits and ends of every race.
WITH l AS (SELECT DISTINCT raceId, driverId, lap, position, milliseconds AS ms FROM lap_times),
p1 AS (SELECT * FROM l WHERE position = 1),
r AS (SELECT *, TRY_CAST(NULLIF(CAST(position AS VARCHAR), '\N') AS DOUBLE) IS NOT NULL AS classified FROM results
      QUALIFY row_number() OVER (PARTITION BY raceId, driverId ORDER BY positionOrder) = 1)
SELECT raceId, lap, 'lead' AS event, driverId, 1 AS place FROM p1 a
 WHERE NOT EXISTS (SELECT 1 FROM p1 b WHERE b.raceId = a.raceId AND b.driverId = a.driverId
                      AND b.lap = (SELECT max(lap) FROM p1 c WHERE c.raceId = a.raceId AND c.lap < a.lap))
UNION ALL
SELECT raceId, lap, 'fastest', driverId, position FROM l a
 WHERE lap > 1 AND ms = (SELECT min(ms) FROM l b WHERE b.raceId = a.raceId AND b.lap = a.lap)
   AND ms < coalesce((SELECT min(ms) FROM l b WHERE b.raceId = a.raceId AND b.lap < a.lap), ms + 1)
UNION ALL
SELECT s.raceId, s.lap, 'pit', s.driverId, l.position FROM (SELECT DISTINCT raceId, driverId, lap FROM pit_stops) s LEFT JOIN l USING (raceId, driverId, lap)
UNION ALL
SELECT raceId, laps, CASE WHEN classified THEN 'finish' ELSE 'out' END, driverId, CASE WHEN classified THEN positionOrder END FROM r
