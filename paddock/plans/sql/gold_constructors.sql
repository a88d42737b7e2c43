-- Gold constructors: silver rows with ids replaced by labels.
WITH s_constructors AS (
SELECT constructorId, NULLIF(constructorRef, '\N') AS constructorRef, NULLIF(name, '\N') AS name,
       NULLIF(nationality, '\N') AS nationality, NULLIF(url, '\N') AS url
  FROM constructors
)
SELECT constructorId, name, nationality FROM s_constructors
