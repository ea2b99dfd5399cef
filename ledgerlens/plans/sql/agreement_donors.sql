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
)
SELECT donor_id_pk AS id_pk, document_collection, partition_dt, CASE donor_rank WHEN 0 THEN 'dt' ELSE 'kt' END AS side, a_id AS agreement_id FROM donors
