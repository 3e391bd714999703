-- Distinct female and male providers (exact codes) and distinct non-null practices.
SELECT
  COUNT(DISTINCT CASE WHEN Provider_Gender_Code = 'F' THEN npi END)::BIGINT AS female_providers,
  COUNT(DISTINCT CASE WHEN Provider_Gender_Code = 'M' THEN npi END)::BIGINT AS male_providers,
  COUNT(DISTINCT practiceid)::BIGINT AS practices
FROM encounters
