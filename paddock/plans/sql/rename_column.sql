-- Silver constructors with name renamed to constructor.
WITH s_constructors AS (
SELECT constructorId, NULLIF(constructorRef, '\N') AS constructorRef, NULLIF(name, '\N') AS name,
       NULLIF(nationality, '\N') AS nationality, NULLIF(url, '\N') AS url
  FROM constructors
)
SELECT constructorId, constructorRef, name AS constructor, nationality, url FROM s_constructors
