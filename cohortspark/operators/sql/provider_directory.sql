-- Provider attributes by most visits; reads latest_visits (see latest_visits.sql) and registry.
WITH practice AS (
  SELECT npi, practiceid, count(*) AS n FROM latest_visits WHERE practiceid IS NOT NULL GROUP BY npi, practiceid
  QUALIFY row_number() OVER (PARTITION BY npi ORDER BY count(*) DESC, max(encounterdate) DESC, practiceid) = 1
), spec AS (
  SELECT npi, Healthcare_Provider_Taxonomy_Code_1 AS spec FROM latest_visits
  WHERE Healthcare_Provider_Taxonomy_Code_1 IS NOT NULL GROUP BY npi, Healthcare_Provider_Taxonomy_Code_1
  QUALIFY row_number() OVER (PARTITION BY npi ORDER BY count(*) DESC, max(encounterdate) DESC, Healthcare_Provider_Taxonomy_Code_1) = 1
), gender AS (
  SELECT npi, Provider_Gender_Code AS code FROM latest_visits
  WHERE Provider_Gender_Code IS NOT NULL GROUP BY npi, Provider_Gender_Code
  QUALIFY row_number() OVER (PARTITION BY npi ORDER BY count(*) DESC, max(encounterdate) DESC, Provider_Gender_Code) = 1
), listed AS (
  SELECT NPI, gndr FROM registry WHERE gndr IS NOT NULL GROUP BY NPI, gndr
  QUALIFY row_number() OVER (PARTITION BY NPI ORDER BY count(*) DESC, gndr) = 1
)
SELECT v.npi, any_value(p.practiceid) AS practiceid, any_value(s.spec) AS spec, coalesce(any_value(g.code), any_value(l.gndr)) AS gender,
  count(*) AS visits, any_value(p.n) / count(*) AS practice_share, min(encounterdate) AS first_visit, max(encounterdate) AS last_visit,
  v.npi IN (SELECT NPI FROM registry WHERE NPI IS NOT NULL) AS registered, (SELECT max(Grd_yr)::INT FROM registry r WHERE r.NPI = v.npi) AS grad_year
FROM latest_visits v LEFT JOIN practice p USING (npi) LEFT JOIN spec s USING (npi) LEFT JOIN gender g USING (npi) LEFT JOIN listed l ON l.NPI = v.npi
GROUP BY v.npi
