-- Head-to-head finishes of teammate pairs per season and team.
WITH cars AS (
  SELECT raceId, constructorId, driverId, min(positionOrder) AS place FROM results GROUP BY ALL)
SELECT r.year, a.constructorId, a.driverId AS driver_a, b.driverId AS driver_b, count(*) AS races,
       count(*) FILTER (WHERE a.place < b.place) AS a_ahead, count(*) FILTER (WHERE b.place < a.place) AS b_ahead
  FROM cars a JOIN cars b ON a.raceId = b.raceId AND a.constructorId = b.constructorId AND a.driverId < b.driverId
  JOIN races r ON a.raceId = r.raceId
 GROUP BY r.year, a.constructorId, a.driverId, b.driverId
