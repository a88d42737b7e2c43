-- Each driver's last standings row of an earlier race in the same year.
WITH cal AS (SELECT raceId, year, row_number() OVER (PARTITION BY year ORDER BY date, round, raceId) AS n FROM races),
st AS (SELECT s.*, c.year, c.n FROM driver_standings s JOIN cal c USING (raceId)),
top AS (SELECT r.resultId, max((s.n, s.driverStandingsId)) AS k
          FROM results r JOIN cal c USING (raceId) JOIN st s ON s.driverId = r.driverId AND s.year = c.year AND s.n < c.n GROUP BY r.resultId)
SELECT r.resultId, r.raceId, r.driverId, CASE WHEN t.k IS NULL THEN 0.0 ELSE s.points END AS points_before, s.position AS place_before
  FROM results r JOIN cal c USING (raceId) LEFT JOIN top t USING (resultId)
  LEFT JOIN driver_standings s ON s.driverStandingsId = t.k[2]
