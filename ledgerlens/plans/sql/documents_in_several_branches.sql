WITH scope AS (SELECT * FROM ekp_postings WHERE asnu_code_fk = '6000' AND partition_dt BETWEEN TIMESTAMPTZ '2023-04-01 00:00:00+00' AND TIMESTAMPTZ '2024-09-30 00:00:00+00'),
seeds AS (
  SELECT * FROM scope
  WHERE document_collection IS NOT NULL AND (substr(dt_account, 1, 5) IN ('91704', '91803') OR substr(kt_account, 1, 5) IN ('91704', '91803')) AND coalesce(dt_subject_name, kt_subject_name) IS NOT NULL
),
maxima AS (
  SELECT document_collection, max(dt_agreement_id_ek) AS d, max(kt_agreement_id_ek) AS k FROM seeds GROUP BY document_collection
),
donors AS (
  SELECT s.document_collection, s.partition_dt, s.id_pk AS donor_id_pk, 0 AS donor_rank,
         s.dt_agreement_id_ek AS a_id, s.dt_agreement_number AS a_number, s.dt_agreement_date AS a_date,
         s.dt_agreement_date_close AS a_close, s.dt_subject_name AS a_subject
  FROM scope s JOIN maxima m ON s.document_collection = m.document_collection AND s.dt_agreement_id_ek = m.d
  UNION ALL
  SELECT s.document_collection, s.partition_dt, s.id_pk, 1,
         s.kt_agreement_id_ek, s.kt_agreement_number, s.kt_agreement_date, s.kt_agreement_date_close, s.kt_subject_name
  FROM scope s JOIN maxima m ON s.document_collection = m.document_collection AND s.kt_agreement_id_ek = m.k
),
pairs AS (
  SELECT l.* REPLACE (
           d.a_subject AS dt_subject_name, d.a_subject AS kt_subject_name,
           d.a_id AS dt_agreement_id_ek, d.a_number AS dt_agreement_number, d.a_date AS dt_agreement_date,
           d.a_close AS dt_agreement_date_close, d.a_id AS kt_agreement_id_ek, d.a_number AS kt_agreement_number,
           d.a_date AS kt_agreement_date, d.a_close AS kt_agreement_date_close),
         NOT coalesce(substr(l.dt_account, 1, 5) IN ('45918', '47425', '60324'), false) AS dt_is_in_sheet, NOT coalesce(substr(l.kt_account, 1, 5) IN ('45918', '47425', '60324'), false) AS kt_is_in_sheet,
         d.a_id AS donor_id, d.donor_rank, d.donor_id_pk
  FROM scope l JOIN donors d ON l.document_collection = d.document_collection AND l.partition_dt = d.partition_dt
  WHERE (substr(l.dt_account, 1, 5) IN ('45918', '47425', '60324') OR substr(l.kt_account, 1, 5) IN ('45918', '47425', '60324'))
),
linked_rows AS (
  SELECT * EXCLUDE (rn, donor_id, donor_rank, donor_id_pk) FROM (
    SELECT *, row_number() OVER (PARTITION BY docum_id ORDER BY id_pk, donor_id DESC, donor_rank, donor_id_pk) AS rn FROM pairs
  ) WHERE rn = 1
),
rules_in AS (SELECT coalesce(payment_purpose_pattern, 'null') AS p FROM purpose_rules WHERE asnu_code_fk = '6000' AND tax_doc_type_code = 'sheet_302' AND use_type = 'INCLUDE'),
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
),
branch_rows AS (
  SELECT *, 'linked' AS branch FROM linked_rows
  UNION ALL BY NAME
  SELECT *, 'purpose' AS branch FROM purpose_rows
)
SELECT docum_id FROM branch_rows WHERE docum_id IS NOT NULL GROUP BY docum_id HAVING count(DISTINCT branch) = 2
