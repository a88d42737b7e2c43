-- Completed laps of each result against recorded lap rows.
WITH rec AS (SELECT raceId, driverId, count(DISTINCT lap) AS recorded_laps, max(lap) AS max_lap FROM lap_times GROUP BY ALL)
SELECT r.resultId, r.raceId, r.driverId, r.laps, coalesce(rec.recorded_laps, 0) AS recorded_laps, rec.max_lap,
       r.laps = coalesce(rec.recorded_laps, 0) AS matches
  FROM results r LEFT JOIN rec ON r.raceId = rec.raceId AND r.driverId = rec.driverId
