SELECT table_name, asnu_code_fk, load_day, count(*) AS postings, count(DISTINCT docum_id) AS documents FROM (
  SELECT 'ekp_postings' AS table_name, asnu_code_fk, CAST(partition_dt AT TIME ZONE 'UTC' AS DATE) AS load_day, docum_id FROM ekp_postings
  UNION ALL
  SELECT 'eks_postings', asnu_code_fk, CAST(partition_dt AT TIME ZONE 'UTC' AS DATE), docum_id FROM eks_postings
) GROUP BY table_name, asnu_code_fk, load_day
