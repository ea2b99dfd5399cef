SELECT * FROM (SELECT * FROM eks_postings WHERE asnu_code_fk = '9000' AND partition_dt BETWEEN TIMESTAMPTZ '2023-04-01 00:00:00+00' AND TIMESTAMPTZ '2024-09-30 00:00:00+00') WHERE (substr(dt_account, 1, 5) IN ('91703', '91704', '91803') AND dt_agreement_id_ek IS NOT NULL) OR (substr(kt_account, 1, 5) IN ('91703', '91704', '91803') AND kt_agreement_id_ek IS NOT NULL)
