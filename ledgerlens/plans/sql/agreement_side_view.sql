WITH scope AS (SELECT * FROM eks_postings WHERE asnu_code_fk = '9000' AND partition_dt BETWEEN TIMESTAMPTZ '2023-04-01 00:00:00+00' AND TIMESTAMPTZ '2024-09-30 00:00:00+00')
SELECT id_pk, 'dt' AS side, dt_agreement_id_ek AS agreement_id, dt_agreement_number AS agreement_number,
       dt_agreement_date AS agreement_date, dt_agreement_date_close AS agreement_date_close, dt_subject_name AS subject_name,
       document_collection, partition_dt FROM scope
UNION ALL
SELECT id_pk, 'kt', kt_agreement_id_ek, kt_agreement_number, kt_agreement_date, kt_agreement_date_close, kt_subject_name,
       document_collection, partition_dt FROM scope
