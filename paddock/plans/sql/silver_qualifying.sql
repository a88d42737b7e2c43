-- Silver form of the qualifying source: missing token as NULL, text read as numbers or dates by column.
SELECT qualifyId, raceId, driverId, constructorId, number, position,
       NULLIF(q1, '\N') AS q1, NULLIF(q2, '\N') AS q2, NULLIF(q3, '\N') AS q3
  FROM qualifying
