-- Fastest lap of each race and every car that set it.
WITH dl AS (SELECT DISTINCT raceId, driverId, lap, position, milliseconds FROM lap_times)
SELECT raceId, driverId, lap, milliseconds FROM dl d
 WHERE milliseconds = (SELECT min(milliseconds) FROM dl d2 WHERE d2.raceId = d.raceId)
