SELECT id_pk, docum_id, document_collection, document_collection IS NOT NULL AS has_collection FROM (SELECT * FROM eks_postings WHERE asnu_code_fk = '9000' AND partition_dt BETWEEN TIMESTAMPTZ '2023-04-01 00:00:00+00' AND TIMESTAMPTZ '2024-09-30 00:00:00+00')
