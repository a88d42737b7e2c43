-- Stored driver standings against points recomputed from results.
WITH sr AS (
  SELECT d.driverStandingsId, d.raceId, d.driverId, d.points AS stored_points, r.year, r.date, r.round
    FROM driver_standings d LEFT JOIN races r ON d.raceId = r.raceId),
calc AS (
  SELECT sr.driverStandingsId,
         CASE WHEN sr.year IS NULL THEN NULL ELSE coalesce((
           SELECT sum(f.points) FROM results f JOIN races r2 ON f.raceId = r2.raceId
            WHERE f.driverId = sr.driverId AND r2.year = sr.year
              AND (r2.date < sr.date OR (r2.date = sr.date AND r2.round <= sr.round))), 0.0) END AS computed_points
    FROM sr)
SELECT sr.driverStandingsId, sr.raceId, sr.driverId, sr.stored_points, c.computed_points,
       coalesce(abs(sr.stored_points - c.computed_points) <= 1e-6, false) AS matches
  FROM sr JOIN calc c ON sr.driverStandingsId = c.driverStandingsId
