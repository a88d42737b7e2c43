-- Silver form of the constructor_standings source: missing token as NULL, text read as numbers or dates by column.
SELECT constructorStandingsId, raceId, constructorId, points, position, NULLIF(positionText, '\N') AS positionText, wins FROM constructor_standings
