SELECT id_pk, dt_account, kt_account, NOT coalesce(substr(dt_account, 1, 5) IN ('32505', '45918', '45818', '47425', '60324'), false) AS dt_is_in_sheet, NOT coalesce(substr(kt_account, 1, 5) IN ('32505', '45918', '45818', '47425', '60324'), false) AS kt_is_in_sheet FROM (SELECT * FROM eks_postings WHERE asnu_code_fk = '9000' AND partition_dt BETWEEN TIMESTAMPTZ '2023-04-01 00:00:00+00' AND TIMESTAMPTZ '2024-09-30 00:00:00+00')
