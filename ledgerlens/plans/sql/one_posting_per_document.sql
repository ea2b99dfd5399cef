SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY docum_id ORDER BY id_pk) AS rn FROM (SELECT * FROM eks_postings WHERE asnu_code_fk = '9000' AND partition_dt BETWEEN TIMESTAMPTZ '2023-04-01 00:00:00+00' AND TIMESTAMPTZ '2024-09-30 00:00:00+00')) WHERE rn = 1
