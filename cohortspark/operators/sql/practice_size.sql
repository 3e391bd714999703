-- Distinct providers per practice: distinct (practice, provider) pairs, nulls kept as values.
SELECT practiceid, COUNT(*)::BIGINT AS grp_size
FROM (SELECT DISTINCT practiceid, npi FROM encounters) AS pairs
GROUP BY practiceid
