-- Charlson score per patient: prefix-matched conditions, outranked ones dropped, weights summed.
WITH codes AS (
  SELECT DISTINCT patientuid, regexp_replace(upper(encounterdiagnosiscode), '[\s.]', '', 'g') AS code
  FROM encounters WHERE patientuid IS NOT NULL AND encounterdiagnosiscode IS NOT NULL
), present AS (
  SELECT DISTINCT c.patientuid, m.condition
  FROM codes c JOIN charlson_map m ON starts_with(c.code, m.prefix)
), kept AS (
  SELECT p.* FROM present p
  WHERE NOT EXISTS (
    SELECT 1 FROM present q JOIN charlson_weights w ON w.condition = q.condition
    WHERE q.patientuid = p.patientuid AND w.outranks = p.condition)
), scored AS (
  SELECT k.patientuid, sum(w.weight) AS charl FROM kept k JOIN charlson_weights w USING (condition)
  GROUP BY k.patientuid
)
SELECT pt.patientuid, CAST(coalesce(s.charl, 0) AS INTEGER) AS charl
FROM (SELECT DISTINCT patientuid FROM encounters WHERE patientuid IS NOT NULL) pt
LEFT JOIN scored s USING (patientuid)
