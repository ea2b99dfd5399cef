SELECT * FROM (SELECT * FROM eks_postings WHERE asnu_code_fk = '9000' AND partition_dt BETWEEN TIMESTAMPTZ '2023-04-01 00:00:00+00' AND TIMESTAMPTZ '2024-09-30 00:00:00+00') WHERE NOT (substr(dt_account, 1, 5) IN ('32505', '45918', '45818', '47425', '60324')) OR NOT (substr(kt_account, 1, 5) IN ('32505', '45918', '45818', '47425', '60324'))
