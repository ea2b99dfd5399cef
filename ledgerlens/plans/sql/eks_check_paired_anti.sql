WITH rules_in AS (SELECT coalesce(payment_purpose_pattern, 'null') AS p FROM purpose_rules WHERE asnu_code_fk = '9000' AND tax_doc_type_code = 'sheet_302' AND use_type = 'INCLUDE'),
cmain AS (SELECT s.* FROM (SELECT * FROM eks_postings WHERE asnu_code_fk = '9000' AND partition_dt BETWEEN TIMESTAMPTZ '2023-04-01 00:00:00+00' AND TIMESTAMPTZ '2024-09-30 00:00:00+00' AND document_collection IS NOT NULL) s WHERE (substr(s.dt_account, 1, 5) IN ('91703', '91704', '91803') OR substr(s.kt_account, 1, 5) IN ('91703', '91704', '91803')) AND EXISTS (SELECT 1 FROM rules_in r WHERE s.payment_purpose LIKE '%' || r.p || '%' ESCAPE '\')),
checks AS (SELECT document_collection AS c_collection, partition_dt AS c_day FROM (SELECT * FROM eks_postings WHERE asnu_code_fk = '9000' AND partition_dt BETWEEN TIMESTAMPTZ '2023-04-01 00:00:00+00' AND TIMESTAMPTZ '2024-09-30 00:00:00+00' AND document_collection IS NOT NULL) WHERE is_check AND (substr(dt_account, 1, 5) IN ('91703', '91704', '91803') OR substr(kt_account, 1, 5) IN ('91703', '91704', '91803'))),
check_rows AS (
  SELECT m.*, coalesce(substr(m.dt_account, 1, 5) IN ('91703', '91704', '91803'), false) AS dt_is_in_sheet, coalesce(substr(m.kt_account, 1, 5) IN ('91703', '91704', '91803'), false) AS kt_is_in_sheet FROM cmain m
  WHERE NOT EXISTS (SELECT 1 FROM checks c WHERE c.c_collection = m.document_collection AND c.c_day = m.partition_dt)
)
SELECT id_pk, docum_id, dt_subject_name, kt_subject_name, dt_agreement_id_ek, dt_agreement_number, dt_agreement_date, dt_agreement_date_close, kt_agreement_id_ek, kt_agreement_number, kt_agreement_date, kt_agreement_date_close, document_collection, partition_dt, dt_is_in_sheet, kt_is_in_sheet FROM check_rows
