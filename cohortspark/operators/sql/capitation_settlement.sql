-- Practice pools shared out by attributed patients; reads latest_priced (latest visits with payment) and hcc_risk (yearly scores).
WITH visits AS (SELECT *, year(encounterdate) AS year FROM latest_priced),
owner AS (
  SELECT year, patientuid, npi, practiceid FROM visits WHERE patientuid IS NOT NULL GROUP BY year, patientuid, npi, practiceid
  QUALIFY row_number() OVER (PARTITION BY year, patientuid ORDER BY count(*) DESC, max(encounterdate) DESC, npi, practiceid NULLS FIRST) = 1
), panel AS (
  SELECT o.year, o.practiceid, o.npi, count(*) AS patients, sum(1 + coalesce(r.risk, 0)) AS risk
  FROM owner o LEFT JOIN hcc_risk r USING (year, patientuid) GROUP BY ALL
), paid AS (
  SELECT year, practiceid, npi, count(*) AS visits, 0.66::DOUBLE * sum(coalesce(payment, 0))::DOUBLE AS ffs_pay FROM visits GROUP BY ALL
), paired AS (
  SELECT a.*, coalesce(patients, 0) AS patients, coalesce(risk, 0) AS risk FROM paid a LEFT JOIN panel b
  ON a.year = b.year AND a.npi = b.npi AND a.practiceid IS NOT DISTINCT FROM b.practiceid
), pooled AS (SELECT *, sum(ffs_pay) OVER w AS pool, sum(patients) OVER w AS ps, sum(risk) OVER w AS rs FROM paired WINDOW w AS (PARTITION BY year, practiceid))
SELECT year, practiceid, npi, visits, patients, risk, ffs_pay, pool,
  pool * patients / nullif(ps, 0) AS cap_pay, pool * risk / nullif(rs, 0) AS cap_pay_risk
FROM pooled
