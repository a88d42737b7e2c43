-- Pit stop statistics per race.
WITH ds AS (SELECT DISTINCT raceId, driverId, stop, lap, milliseconds FROM pit_stops)
SELECT raceId, count(*) AS stops, count(DISTINCT driverId) AS cars, avg(milliseconds) AS avg_ms,
       min(milliseconds) AS min_ms, max(milliseconds) AS max_ms
  FROM ds GROUP BY raceId
