-- Points gap between the leader and the next row after every race.
WITH p AS (
  SELECT raceId, points, row_number() OVER (PARTITION BY raceId ORDER BY points DESC) AS rn, count(*) OVER (PARTITION BY raceId) AS n
    FROM driver_standings WHERE points IS NOT NULL)
SELECT raceId, max(points) FILTER (WHERE rn = 1) AS leader_points,
       CASE WHEN max(n) < 2 THEN NULL ELSE max(points) FILTER (WHERE rn = 1) - max(points) FILTER (WHERE rn = 2) END AS gap
  FROM p GROUP BY raceId
