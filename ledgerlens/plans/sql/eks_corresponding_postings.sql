WITH corresponding_rows AS (
  SELECT *, coalesce(dt_account LIKE '47423________55', false) AS dt_is_in_sheet, coalesce(kt_account LIKE '47423________55', false) AS kt_is_in_sheet
  FROM (SELECT * FROM eks_postings WHERE asnu_code_fk = '9000' AND partition_dt BETWEEN TIMESTAMPTZ '2023-04-01 00:00:00+00' AND TIMESTAMPTZ '2024-09-30 00:00:00+00')
  WHERE (dt_account LIKE '47423________55' AND substr(kt_account, 1, 3) IN ('445', '446', '447', '448', '449', '450', '451', '452', '453', '454', '455', '456', '457'))
     OR (kt_account LIKE '47423________55' AND substr(dt_account, 1, 3) IN ('445', '446', '447', '448', '449', '450', '451', '452', '453', '454', '455', '456', '457'))
)
SELECT id_pk, docum_id, dt_subject_name, kt_subject_name, dt_agreement_id_ek, dt_agreement_number, dt_agreement_date, dt_agreement_date_close, kt_agreement_id_ek, kt_agreement_number, kt_agreement_date, kt_agreement_date_close, document_collection, partition_dt, dt_is_in_sheet, kt_is_in_sheet FROM corresponding_rows
