WITH rules_in AS (SELECT coalesce(payment_purpose_pattern, 'null') AS p FROM purpose_rules WHERE asnu_code_fk = '6000' AND tax_doc_type_code = 'sheet_302' AND use_type = 'INCLUDE'),
pscope AS (SELECT * FROM ekp_postings WHERE asnu_code_fk = '6000' AND partition_dt BETWEEN TIMESTAMPTZ '2023-04-01 00:00:00+00' AND TIMESTAMPTZ '2024-09-30 00:00:00+00'),
main AS (
  SELECT s.* FROM pscope s
  WHERE s.document_collection IS NOT NULL AND (substr(s.dt_account, 1, 5) IN ('91704', '91803') OR substr(s.kt_account, 1, 5) IN ('91704', '91803')) AND EXISTS (SELECT 1 FROM rules_in r WHERE s.payment_purpose LIKE '%' || r.p || '%' ESCAPE '\')
),
companions AS (
  SELECT DISTINCT document_collection, partition_dt FROM pscope
  WHERE NOT (substr(dt_account, 1, 5) IN ('45918', '47425', '60324')) OR NOT (substr(kt_account, 1, 5) IN ('45918', '47425', '60324'))
),
purpose_rows AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT m.*, coalesce(substr(m.dt_account, 1, 5) IN ('91704', '91803'), false) AS dt_is_in_sheet, coalesce(substr(m.kt_account, 1, 5) IN ('91704', '91803'), false) AS kt_is_in_sheet,
           row_number() OVER (PARTITION BY m.docum_id ORDER BY m.id_pk) AS rn
    FROM main m
    WHERE EXISTS (SELECT 1 FROM companions c WHERE c.document_collection = m.document_collection AND c.partition_dt = m.partition_dt)
  ) WHERE rn = 1
)
SELECT id_pk, docum_id, dt_subject_name, kt_subject_name, dt_agreement_id_ek, dt_agreement_number, dt_agreement_date, dt_agreement_date_close, kt_agreement_id_ek, kt_agreement_number, kt_agreement_date, kt_agreement_date_close, document_collection, partition_dt, dt_is_in_sheet, kt_is_in_sheet FROM purpose_rows
