-- Five-lap moving average lap time.
WITH dl AS (SELECT DISTINCT raceId, driverId, lap, position, milliseconds FROM lap_times)
SELECT raceId, driverId, lap,
       avg(milliseconds) OVER (PARTITION BY raceId, driverId ORDER BY lap RANGE BETWEEN 4 PRECEDING AND CURRENT ROW) AS avg5_ms
  FROM dl
