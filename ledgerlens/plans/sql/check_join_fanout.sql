WITH rules_in AS (SELECT coalesce(payment_purpose_pattern, 'null') AS p FROM purpose_rules WHERE asnu_code_fk = '9000' AND tax_doc_type_code = 'sheet_302' AND use_type = 'INCLUDE'),
cmain AS (SELECT s.* FROM (SELECT * FROM eks_postings WHERE asnu_code_fk = '9000' AND partition_dt BETWEEN TIMESTAMPTZ '2023-04-01 00:00:00+00' AND TIMESTAMPTZ '2024-09-30 00:00:00+00' AND document_collection IS NOT NULL) s WHERE (substr(s.dt_account, 1, 5) IN ('91703', '91704', '91803') OR substr(s.kt_account, 1, 5) IN ('91703', '91704', '91803')) AND EXISTS (SELECT 1 FROM rules_in r WHERE s.payment_purpose LIKE '%' || r.p || '%' ESCAPE '\')),
checks AS (SELECT id_pk AS check_id_pk, document_collection AS c_collection, partition_dt AS c_day FROM (SELECT * FROM eks_postings WHERE asnu_code_fk = '9000' AND partition_dt BETWEEN TIMESTAMPTZ '2023-04-01 00:00:00+00' AND TIMESTAMPTZ '2024-09-30 00:00:00+00' AND document_collection IS NOT NULL) WHERE is_check AND (substr(dt_account, 1, 5) IN ('91703', '91704', '91803') OR substr(kt_account, 1, 5) IN ('91703', '91704', '91803'))),
pairs AS (
  SELECT m.id_pk, count(c.check_id_pk) AS n FROM (SELECT DISTINCT id_pk, document_collection, partition_dt FROM cmain) m
  LEFT JOIN checks c ON m.document_collection <> c.c_collection AND m.partition_dt <> c.c_day GROUP BY m.id_pk
)
SELECT id_pk, greatest(n, 1) AS output_rows FROM pairs
