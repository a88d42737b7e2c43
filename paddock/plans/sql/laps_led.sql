-- Laps led per driver and race.
WITH dl AS (SELECT DISTINCT raceId, driverId, lap, position, milliseconds FROM lap_times)
SELECT raceId, driverId, count(DISTINCT lap) AS laps_led FROM dl WHERE position = 1 GROUP BY raceId, driverId
