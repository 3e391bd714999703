-- Condition categories per patient and date after the hierarchy.
WITH cats AS (
  SELECT DISTINCT e.patientuid, e.encounterdate, m.category
  FROM encounters e JOIN hcc_map m
    ON m.code = regexp_replace(upper(e.encounterdiagnosiscode), '[\s.]', '', 'g')
   AND m.year = year(e.encounterdate)
  WHERE e.patientuid IS NOT NULL AND e.encounterdate IS NOT NULL
)
SELECT c.* FROM cats c
WHERE NOT EXISTS (
  SELECT 1 FROM cats h JOIN hcc_hierarchy y ON y.higher = h.category
  WHERE h.patientuid = c.patientuid AND h.encounterdate = c.encounterdate AND y.lower = c.category)
