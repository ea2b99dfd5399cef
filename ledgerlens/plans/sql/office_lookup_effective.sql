SELECT s.id_pk, s.docum_filial_ek, s.docum_filial_dp_code, s.partition_dt, o.filial_code_fk AS filial_code
FROM (SELECT * FROM eks_postings WHERE asnu_code_fk = '9000' AND partition_dt BETWEEN TIMESTAMPTZ '2023-04-01 00:00:00+00' AND TIMESTAMPTZ '2024-09-30 00:00:00+00') s
LEFT JOIN filial_map o
  ON o.usl_div_sk = s.docum_filial_ek AND o.usl_div_dp_code = s.docum_filial_dp_code
 AND s.partition_dt BETWEEN (o.start_date::TIMESTAMP AT TIME ZONE 'UTC') AND (o.end_date::TIMESTAMP AT TIME ZONE 'UTC')
