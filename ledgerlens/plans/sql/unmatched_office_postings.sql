WITH scope AS (SELECT * FROM ekp_postings WHERE asnu_code_fk = '6000' AND partition_dt BETWEEN TIMESTAMPTZ '2023-04-01 00:00:00+00' AND TIMESTAMPTZ '2024-09-30 00:00:00+00' UNION ALL BY NAME SELECT * FROM eks_postings WHERE asnu_code_fk = '9000' AND partition_dt BETWEEN TIMESTAMPTZ '2023-04-01 00:00:00+00' AND TIMESTAMPTZ '2024-09-30 00:00:00+00')
SELECT s.asnu_code_fk, s.id_pk, s.docum_filial_ek, s.docum_filial_dp_code, s.partition_dt,
       CASE WHEN EXISTS (SELECT 1 FROM filial_map k WHERE k.usl_div_sk = s.docum_filial_ek AND k.usl_div_dp_code = s.docum_filial_dp_code)
            THEN 'not_valid' ELSE 'no_key' END AS reason
FROM scope s
WHERE NOT EXISTS (
  SELECT 1 FROM filial_map o
  WHERE o.usl_div_sk = s.docum_filial_ek AND o.usl_div_dp_code = s.docum_filial_dp_code
    AND s.partition_dt BETWEEN (o.start_date::TIMESTAMP AT TIME ZONE 'UTC') AND (o.end_date::TIMESTAMP AT TIME ZONE 'UTC')
)
