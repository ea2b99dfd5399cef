SELECT payment_purpose, count(*) AS count_estimate
FROM (SELECT * FROM eks_postings WHERE asnu_code_fk = '9000' AND partition_dt BETWEEN TIMESTAMPTZ '2023-04-01 00:00:00+00' AND TIMESTAMPTZ '2024-09-30 00:00:00+00')
WHERE payment_purpose IS NOT NULL
GROUP BY payment_purpose
ORDER BY count_estimate DESC, payment_purpose
LIMIT 20
