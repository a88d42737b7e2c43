-- Silver form of the driver_standings source: missing token as NULL, text read as numbers or dates by column.
SELECT driverStandingsId, raceId, driverId, points, position, NULLIF(positionText, '\N') AS positionText, wins FROM driver_standings
