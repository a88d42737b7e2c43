-- Pairs of stops in one race whose times overlap.
WITH s AS (SELECT DISTINCT raceId, driverId, stop, epoch_ms(CAST('1970-01-01 ' || time AS TIMESTAMP)) AS b, milliseconds AS ms FROM pit_stops
            WHERE regexp_full_match(time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]'))
SELECT x.raceId, x.driverId, x.stop, y.driverId AS rivalId, y.stop AS rival_stop, least(x.b + x.ms, y.b + y.ms) - greatest(x.b, y.b) AS overlap_ms
  FROM s x JOIN s y ON x.raceId = y.raceId AND x.driverId < y.driverId
 WHERE least(x.b + x.ms, y.b + y.ms) > greatest(x.b, y.b)
