SELECT document_collection, max(dt_agreement_id_ek) AS max_dt_agreement_id, max(kt_agreement_id_ek) AS max_kt_agreement_id
FROM (SELECT * FROM eks_postings WHERE asnu_code_fk = '9000' AND partition_dt BETWEEN TIMESTAMPTZ '2023-04-01 00:00:00+00' AND TIMESTAMPTZ '2024-09-30 00:00:00+00' AND document_collection IS NOT NULL) WHERE dt_subject_name IS NOT NULL OR kt_subject_name IS NOT NULL GROUP BY document_collection
