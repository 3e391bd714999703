-- Visits paired with every registry row of their provider; missing years take the joined-row mean.
WITH j AS (
  SELECT e.*, CAST(r.Grd_yr AS DOUBLE) AS grd
  FROM encounters e LEFT JOIN registry r ON e.npi IS NOT DISTINCT FROM r.NPI
)
SELECT j.* EXCLUDE (grd), coalesce(grd, (SELECT avg(grd) FROM j)) AS Grd_yr FROM j
