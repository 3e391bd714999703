-- Provider features over the literal visit x registry x category-row join of the study.
WITH j AS (
  SELECT e.*, CAST(r.Grd_yr AS DOUBLE) AS grd
  FROM encounters e LEFT JOIN registry r ON e.npi IS NOT DISTINCT FROM r.NPI
), ej AS (
  SELECT j.* EXCLUDE (grd), coalesce(grd, (SELECT avg(grd) FROM j)) AS Grd_yr FROM j
), d AS (
  SELECT medicare_rate AS dm, medicaid_selfpay_rate AS dother, commercial_rate AS dp
  FROM fee_schedule WHERE code = '99214'
), p AS (
  SELECT e.*,
    CASE WHEN e.encountertypecode IS NULL THEN NULL ELSE
      e.insmcare * coalesce(f.medicare_rate, 0)
      + (CASE WHEN e.insmcaid <> 0 OR e.insself <> 0 THEN 1
              WHEN e.insmcaid = 0 AND e.insself = 0 THEN 0 END) * coalesce(f.medicaid_selfpay_rate, 0)
      + e.inspriv * coalesce(f.commercial_rate, 0) END AS raw_payment
  FROM ej e LEFT JOIN fee_schedule f ON f.code = e.encountertypecode
), priced AS (
  SELECT p.*,
    CASE WHEN raw_payment = 0 AND inspriv = 1 THEN (SELECT dp FROM d)
         WHEN raw_payment = 0 AND insself = 1 THEN (SELECT dother FROM d)
         WHEN raw_payment = 0 AND insmcare = 1 THEN (SELECT dm FROM d)
         WHEN raw_payment = 0 AND insmcaid = 1 THEN (SELECT dother FROM d)
         ELSE raw_payment END AS payment
  FROM p
), annual AS (
  SELECT npi, year(encounterdate) AS enc_year, count(*) AS encounters,
    CASE WHEN count(Provider_Gender_Code) = count(*) THEN max(CAST(Provider_Gender_Code = 'F' AS INT)) END AS prov_gdr,
    CASE WHEN count(payment) = count(*) THEN sum(payment) END AS gross_rev
  FROM priced GROUP BY ALL
), rev AS (
  SELECT npi, avg(CAST(gross_rev AS DOUBLE)) AS gross_rev FROM annual WHERE encounters > 50 GROUP BY npi
), codes AS (
  SELECT DISTINCT patientuid, regexp_replace(upper(encounterdiagnosiscode), '[\s.]', '', 'g') AS code
  FROM encounters WHERE patientuid IS NOT NULL AND encounterdiagnosiscode IS NOT NULL
), present AS (
  SELECT DISTINCT c.patientuid, m.condition FROM codes c JOIN charlson_map m ON starts_with(c.code, m.prefix)
), kept AS (
  SELECT p.* FROM present p WHERE NOT EXISTS (
    SELECT 1 FROM present q JOIN charlson_weights w ON w.condition = q.condition
    WHERE q.patientuid = p.patientuid AND w.outranks = p.condition)
), charl AS (
  SELECT pt.patientuid, coalesce(s.charl, 0) AS charl
  FROM (SELECT DISTINCT patientuid FROM encounters WHERE patientuid IS NOT NULL) pt
  LEFT JOIN (SELECT k.patientuid, sum(w.weight) AS charl FROM kept k JOIN charlson_weights w USING (condition)
             GROUP BY k.patientuid) s USING (patientuid)
), cats AS (
  SELECT DISTINCT e.patientuid, e.encounterdate, m.category
  FROM encounters e JOIN hcc_map m
    ON m.code = regexp_replace(upper(e.encounterdiagnosiscode), '[\s.]', '', 'g') AND m.year = year(e.encounterdate)
  WHERE e.patientuid IS NOT NULL AND e.encounterdate IS NOT NULL
), hcat AS (
  SELECT c.* FROM cats c WHERE NOT EXISTS (
    SELECT 1 FROM cats h JOIN hcc_hierarchy y ON y.higher = h.category
    WHERE h.patientuid = c.patientuid AND h.encounterdate = c.encounterdate AND y.lower = c.category)
), filled AS (
  SELECT patientuid, category AS hcc FROM hcat
  UNION ALL
  SELECT DISTINCT patientuid, 1 FROM encounters
  WHERE patientuid IS NOT NULL AND patientuid NOT IN (SELECT patientuid FROM hcat)
), psize AS (
  SELECT practiceid, count(*) AS grp_size FROM (SELECT DISTINCT practiceid, npi FROM encounters) GROUP BY practiceid
), r AS (
  SELECT ej.*, c.charl, h.hcc, rv.gross_rev, ps.grp_size,
    CAST(ej.Provider_Gender_Code = 'F' AS INT) AS fgdr,
    CAST(ej.gender IN ('F', 'female', 'Female', 'FEMALE') AS INT) AS fem,
    CAST(ej.encountertypecode IN ('99201','99202','99203','99204','99205') AS INT) AS newp,
    CAST(ej.encountertypecode IN ('99211','99212','99213','99214','99215','G0402','G0438','G0439') AS INT) AS estp,
    CASE WHEN ej.insmcaid IS NOT NULL AND ej.insmcare IS NOT NULL THEN CAST(ej.insmcaid = 1 AS INT) END AS mcaid
  FROM ej
  LEFT JOIN charl c ON ej.patientuid IS NOT DISTINCT FROM c.patientuid
  LEFT JOIN filled h ON ej.patientuid IS NOT DISTINCT FROM h.patientuid
  LEFT JOIN rev rv ON ej.npi IS NOT DISTINCT FROM rv.npi
  LEFT JOIN psize ps ON ej.practiceid IS NOT DISTINCT FROM ps.practiceid
), a AS (
  SELECT npi, count(*) AS encounters,
    CASE WHEN count(fgdr) = count(*) THEN max(fgdr) END AS prov_gdr,
    CASE WHEN count(charl) = count(*) THEN avg(charl) END AS charl,
    CASE WHEN count(hcc) = count(*) THEN avg(hcc) END AS hcc,
    CASE WHEN count(gross_rev) = count(*) THEN avg(gross_rev) END AS gross_rev,
    CASE WHEN count(Grd_yr) = count(*) THEN avg(Grd_yr) END AS Grd_yr,
    CASE WHEN count(grp_size) = count(*) THEN avg(grp_size) END AS grp_size,
    CASE WHEN count(birthyear) = count(*) THEN 2019 - avg(birthyear) END AS mean_age,
    CASE WHEN count(birthyear) = count(*) THEN 2019 - max(birthyear) END AS min_age,
    CASE WHEN count(birthyear) = count(*) THEN 2019 - min(birthyear) END AS max_age,
    CASE WHEN count(fem) = count(*) THEN avg(fem) END AS gdr,
    CASE WHEN count(newp) = count(*) THEN avg(newp) END AS new_pts,
    CASE WHEN count(estp) = count(*) THEN avg(estp) END AS est_pts,
    CASE WHEN count(mcaid) = count(*) THEN avg(mcaid) END AS insmcaid,
    CASE WHEN count(insmcare) = count(*) THEN avg(insmcare) END AS insmcare,
    CASE WHEN count(insself) = count(*) THEN avg(insself) END AS insself,
    CASE WHEN count(inspriv) = count(*) THEN avg(inspriv) END AS inspriv,
    CASE WHEN count(Grd_yr) = count(*) THEN 2019 - max(Grd_yr) END AS yrs_prac
  FROM r GROUP BY npi
), pan AS (
  SELECT npi, count(*) / 3.19 AS panel FROM ej GROUP BY npi
), keys AS (
  SELECT DISTINCT npi, Healthcare_Provider_Taxonomy_Code_1 AS spec, practiceid FROM encounters
)
SELECT k.npi, k.spec, k.practiceid, a.prov_gdr, a.encounters, pan.panel, a.charl, a.hcc, a.gross_rev,
  a.Grd_yr, a.grp_size, a.mean_age, a.min_age, a.max_age, a.gdr, a.new_pts, a.est_pts,
  a.insmcaid, a.insmcare, a.insself, a.inspriv, a.yrs_prac
FROM keys k JOIN a ON k.npi IS NOT DISTINCT FROM a.npi JOIN pan ON k.npi IS NOT DISTINCT FROM pan.npi
