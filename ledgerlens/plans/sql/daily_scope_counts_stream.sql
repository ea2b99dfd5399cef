SELECT CAST(partition_dt AT TIME ZONE 'UTC' AS DATE) AS load_day, count(*) AS postings
FROM (SELECT * FROM eks_postings WHERE asnu_code_fk = '9000' AND partition_dt BETWEEN TIMESTAMPTZ '2023-04-01 00:00:00+00' AND TIMESTAMPTZ '2024-09-30 00:00:00+00')
GROUP BY load_day
