-- Places won and lost lap by lap per driver and race.
WITH dl AS (SELECT DISTINCT raceId, driverId, lap, position, milliseconds FROM lap_times),
pairs AS (SELECT a.raceId, a.driverId, b.position - a.position AS delta
            FROM dl a JOIN dl b ON a.raceId = b.raceId AND a.driverId = b.driverId AND b.lap = a.lap - 1
           WHERE a.position IS NOT NULL AND b.position IS NOT NULL)
SELECT c.raceId, c.driverId, CAST(coalesce(sum(greatest(p.delta, 0)), 0) AS BIGINT) AS places_gained,
       CAST(coalesce(sum(greatest(-p.delta, 0)), 0) AS BIGINT) AS places_lost
  FROM (SELECT DISTINCT raceId, driverId FROM dl) c
  LEFT JOIN pairs p ON c.raceId = p.raceId AND c.driverId = p.driverId
 GROUP BY c.raceId, c.driverId
