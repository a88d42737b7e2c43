-- Stops made just behind a rival that answered within five laps.
WITH dl AS (SELECT DISTINCT raceId, driverId, lap, position FROM lap_times),
stops AS (SELECT DISTINCT raceId, driverId, lap FROM pit_stops),
chased AS (SELECT s.raceId, s.driverId, r.driverId AS rivalId, s.lap
             FROM stops s
             JOIN dl o ON o.raceId = s.raceId AND o.driverId = s.driverId AND o.lap = s.lap - 1
             JOIN dl r ON r.raceId = s.raceId AND r.lap = s.lap - 1 AND r.position = o.position - 1
            WHERE NOT EXISTS (SELECT 1 FROM stops x WHERE x.raceId = s.raceId AND x.driverId = r.driverId AND x.lap = s.lap)),
answered AS (SELECT c.raceId, c.driverId, c.rivalId, c.lap, min(s.lap) AS rival_lap
               FROM chased c JOIN stops s ON s.raceId = c.raceId AND s.driverId = c.rivalId AND s.lap > c.lap
              GROUP BY ALL HAVING min(s.lap) <= c.lap + 5)
SELECT a.raceId, a.driverId, a.rivalId, a.lap, a.rival_lap, o.position < r.position AS succeeded
  FROM answered a
  JOIN dl o ON o.raceId = a.raceId AND o.driverId = a.driverId AND o.lap = a.rival_lap + 1
  JOIN dl r ON r.raceId = a.raceId AND r.driverId = a.rivalId AND r.lap = a.rival_lap + 1
