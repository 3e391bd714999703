-- Visit payment: flag-times-rate sums with payer-ordered defaults for zero payments.
WITH d AS (
  SELECT medicare_rate AS dm, medicaid_selfpay_rate AS dother, commercial_rate AS dp
  FROM fee_schedule WHERE code = '99214'
), p AS (
  SELECT e.*,
    CASE WHEN e.encountertypecode IS NULL THEN NULL ELSE
      e.insmcare * coalesce(f.medicare_rate, 0)
      + (CASE WHEN e.insmcaid <> 0 OR e.insself <> 0 THEN 1
              WHEN e.insmcaid = 0 AND e.insself = 0 THEN 0 END) * coalesce(f.medicaid_selfpay_rate, 0)
      + e.inspriv * coalesce(f.commercial_rate, 0) END AS raw_payment
  FROM encounters e LEFT JOIN fee_schedule f ON f.code = e.encountertypecode
)
SELECT p.* EXCLUDE (raw_payment),
  CAST(CASE WHEN raw_payment = 0 AND inspriv = 1 THEN (SELECT dp FROM d)
            WHEN raw_payment = 0 AND insself = 1 THEN (SELECT dother FROM d)
            WHEN raw_payment = 0 AND insmcare = 1 THEN (SELECT dm FROM d)
            WHEN raw_payment = 0 AND insmcaid = 1 THEN (SELECT dother FROM d)
            ELSE raw_payment END AS DECIMAL(14,2)) AS payment
FROM p
