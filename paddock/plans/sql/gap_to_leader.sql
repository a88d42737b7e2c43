-- Cumulative race time and gap to the fastest after every lap.
WITH dl AS (SELECT DISTINCT raceId, driverId, lap, position, milliseconds FROM lap_times),
cum AS (SELECT raceId, driverId, lap,
               CAST(sum(milliseconds) OVER (PARTITION BY raceId, driverId ORDER BY lap ROWS UNBOUNDED PRECEDING) AS BIGINT) AS cumulative_ms
          FROM dl)
SELECT raceId, driverId, lap, cumulative_ms, cumulative_ms - min(cumulative_ms) OVER (PARTITION BY raceId, lap) AS gap_ms FROM cum
