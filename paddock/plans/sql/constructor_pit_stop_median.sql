-- Median pit stop time per team and season.
WITH ds AS (SELECT DISTINCT raceId, driverId, stop, lap, milliseconds FROM pit_stops),
teams AS (SELECT DISTINCT raceId, driverId, constructorId FROM results)
SELECT r.year, t.constructorId, count(*) AS stops, CAST(median(d.milliseconds) AS DOUBLE) AS median_ms
  FROM ds d JOIN teams t ON d.raceId = t.raceId AND d.driverId = t.driverId
  JOIN races r ON d.raceId = r.raceId
 GROUP BY r.year, t.constructorId
