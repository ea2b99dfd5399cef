SELECT asnu_code_fk, id_pk, partition_dt FROM (
  SELECT * FROM ekp_postings WHERE asnu_code_fk = '6000'
  UNION ALL BY NAME
  SELECT * FROM eks_postings WHERE asnu_code_fk = '9000'
) WHERE partition_dt > TIMESTAMPTZ '2024-09-30 00:00:00+00' AND partition_dt < TIMESTAMPTZ '2024-10-01 00:00:00+00'
