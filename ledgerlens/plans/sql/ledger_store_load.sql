SELECT DISTINCT *, CAST(partition_dt AT TIME ZONE 'UTC' AS DATE) AS load_day FROM ekp_postings WHERE asnu_code_fk = '6000'
UNION ALL
SELECT DISTINCT *, CAST(partition_dt AT TIME ZONE 'UTC' AS DATE) AS load_day FROM eks_postings WHERE asnu_code_fk = '9000'
