-- Silver form of the constructors source: missing token as NULL, text read as numbers or dates by column.
SELECT constructorId, NULLIF(constructorRef, '\N') AS constructorRef, NULLIF(name, '\N') AS name,
       NULLIF(nationality, '\N') AS nationality, NULLIF(url, '\N') AS url
  FROM constructors
