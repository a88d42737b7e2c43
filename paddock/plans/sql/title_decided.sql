-- First race of each year after which the leader could no longer be caught.
WITH cal AS (SELECT raceId, year, row_number() OVER (PARTITION BY year ORDER BY date DESC, round DESC, raceId DESC) - 1 AS races_left
               FROM races),
scored AS (SELECT raceId, driverId, sum(points) AS points
             FROM (SELECT raceId, driverId, points FROM results UNION ALL SELECT raceId, driverId, points FROM sprint_results)
            GROUP BY ALL),
best AS (SELECT year, max(points) AS best FROM scored JOIN cal USING (raceId) GROUP BY ALL),
ranked AS (SELECT raceId, driverId, points,
                  points - coalesce(lead(points) OVER w, 0) AS lead, row_number() OVER w AS place
             FROM driver_standings WHERE points IS NOT NULL WINDOW w AS (PARTITION BY raceId ORDER BY points DESC)),
decided AS (SELECT year, raceId, driverId, points, lead, races_left FROM ranked JOIN cal USING (raceId) LEFT JOIN best USING (year)
             WHERE place = 1 AND lead > races_left * coalesce(best, 0))
SELECT * FROM decided QUALIFY row_number() OVER (PARTITION BY year ORDER BY races_left DESC) = 1
