-- Latest valid arrival of every visit; among ties the first by all columns, nulls first.
SELECT * FROM encounters
WHERE npi IS NOT NULL
  AND encounterdate BETWEEN DATE '2000-01-01' AND CAST(received_at AT TIME ZONE 'UTC' AS DATE)
  AND (birthyear IS NULL OR birthyear BETWEEN 1900 AND year(encounterdate))
  AND coalesce(insmcare, 0) IN (0, 1) AND coalesce(insmcaid, 0) IN (0, 1)
  AND coalesce(insself, 0) IN (0, 1) AND coalesce(inspriv, 0) IN (0, 1)
QUALIFY row_number() OVER (PARTITION BY encounterid ORDER BY received_at DESC,
  npi NULLS FIRST, practiceid NULLS FIRST, Provider_Gender_Code NULLS FIRST, Healthcare_Provider_Taxonomy_Code_1 NULLS FIRST,
  patientuid NULLS FIRST, gender NULLS FIRST, birthyear NULLS FIRST, encounterdate NULLS FIRST, encountertypecode NULLS FIRST,
  encounterdiagnosiscode NULLS FIRST, insmcare NULLS FIRST, insmcaid NULLS FIRST, insself NULLS FIRST, inspriv NULLS FIRST) = 1
