-- Lead changes per race.
WITH dl AS (SELECT DISTINCT raceId, driverId, lap, position, milliseconds FROM lap_times),
lead AS (SELECT raceId, lap, list_sort(list(DISTINCT driverId)) AS leaders FROM dl WHERE position = 1 GROUP BY raceId, lap),
ch AS (SELECT a.raceId, count(*) AS n FROM lead a JOIN lead b ON a.raceId = b.raceId AND b.lap = a.lap - 1
        WHERE a.leaders <> b.leaders GROUP BY a.raceId)
SELECT r.raceId, coalesce(ch.n, 0) AS lead_changes FROM (SELECT DISTINCT raceId FROM dl) r LEFT JOIN ch ON r.raceId = ch.raceId
