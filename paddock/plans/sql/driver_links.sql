-- Shortest chains of teammates from the driver with the greatest id.
WITH RECURSIVE mates AS (SELECT DISTINCT a.driverId AS a, b.driverId AS b FROM results a JOIN results b USING (raceId, constructorId) WHERE a.driverId != b.driverId),
chain AS (SELECT max(driverId) AS d, 0 AS links FROM results
          UNION SELECT m.b, c.links + 1 FROM chain c JOIN mates m ON m.a = c.d WHERE c.links < (SELECT count(DISTINCT driverId) FROM results)),
best AS (SELECT d, min(links) AS links FROM chain GROUP BY d)
SELECT r.driverId, b.links, (SELECT min(p.d) FROM best p JOIN mates m ON m.a = p.d WHERE m.b = r.driverId AND p.links = b.links - 1) AS via
  FROM (SELECT DISTINCT driverId FROM results) r LEFT JOIN best b ON b.d = r.driverId
