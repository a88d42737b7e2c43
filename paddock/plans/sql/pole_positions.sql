-- Pole positions per driver and season.
SELECT r.year, q.driverId, count(DISTINCT q.raceId) AS poles
  FROM qualifying q JOIN races r ON q.raceId = r.raceId
 WHERE q.position = 1
 GROUP BY r.year, q.driverId
