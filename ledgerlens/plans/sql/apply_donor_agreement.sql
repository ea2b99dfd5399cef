WITH scope AS (SELECT * FROM eks_postings WHERE asnu_code_fk = '9000' AND partition_dt BETWEEN TIMESTAMPTZ '2023-04-01 00:00:00+00' AND TIMESTAMPTZ '2024-09-30 00:00:00+00' AND document_collection IS NOT NULL),
seeds AS (
  SELECT * FROM scope
  WHERE document_collection IS NOT NULL AND coalesce(dt_subject_name, kt_subject_name) IS NOT NULL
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
         NOT coalesce(substr(l.dt_account, 1, 5) IN ('32505', '45918', '45818', '47425', '60324'), false) AS dt_is_in_sheet, NOT coalesce(substr(l.kt_account, 1, 5) IN ('32505', '45918', '45818', '47425', '60324'), false) AS kt_is_in_sheet,
         d.a_id AS donor_id, d.donor_rank, d.donor_id_pk
  FROM scope l JOIN donors d ON l.document_collection = d.document_collection AND l.partition_dt = d.partition_dt
  WHERE (substr(l.dt_account, 1, 5) IN ('32505', '45918', '45818', '47425', '60324') OR substr(l.kt_account, 1, 5) IN ('32505', '45918', '45818', '47425', '60324'))
)
SELECT id_pk, docum_id, dt_subject_name, kt_subject_name, dt_agreement_id_ek, dt_agreement_number, dt_agreement_date, dt_agreement_date_close, kt_agreement_id_ek, kt_agreement_number, kt_agreement_date, kt_agreement_date_close, document_collection, partition_dt, dt_is_in_sheet, kt_is_in_sheet, donor_id_pk, CASE donor_rank WHEN 0 THEN 'dt' ELSE 'kt' END AS donor_side FROM pairs
