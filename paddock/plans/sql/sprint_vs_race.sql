-- Sprint finish next to the same weekend's race finish.
SELECT s.raceId, s.driverId, s.positionOrder AS sprint_order, r.positionOrder AS race_order,
       s.positionOrder - r.positionOrder AS change
  FROM sprint_results s JOIN results r ON s.raceId = r.raceId AND s.driverId = r.driverId
