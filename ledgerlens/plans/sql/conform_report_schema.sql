SELECT id_pk, dt_subject_name, kt_subject_name, value_date, dt_account, dt_account_ek, kt_account, kt_account_ek, dt_account_currency, kt_account_currency, TRY_CAST(dt_amount AS DECIMAL(17,2)) AS dt_amount, TRY_CAST(kt_amount AS DECIMAL(17,2)) AS kt_amount, dt_is_in_sheet, kt_is_in_sheet, payment_purpose, docum_id, dt_agreement_id_ek, dt_agreement_number, dt_agreement_date, dt_agreement_date_close, kt_agreement_id_ek, kt_agreement_number, kt_agreement_date, kt_agreement_date_close, document_collection, document_in_fold, is_check, CAST(partition_dt AT TIME ZONE 'UTC' AS DATE) AS partition_dt, 'sheet_302' AS tax_doc_type_code, '6000' AS asnu_code_fk FROM (SELECT *, coalesce(substr(dt_account, 1, 5) IN ('91704', '91803'), false) AS dt_is_in_sheet, coalesce(substr(kt_account, 1, 5) IN ('91704', '91803'), false) AS kt_is_in_sheet FROM (SELECT * FROM ekp_postings WHERE asnu_code_fk = '6000' AND partition_dt BETWEEN TIMESTAMPTZ '2023-04-01 00:00:00+00' AND TIMESTAMPTZ '2024-09-30 00:00:00+00'))
