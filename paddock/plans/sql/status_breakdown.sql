-- Results per season and status label.
SELECT r.year, s.status, count(*) AS results
  FROM results f JOIN races r ON f.raceId = r.raceId
  LEFT JOIN statuses s ON f.statusId = s.statusId
 GROUP BY r.year, s.status
