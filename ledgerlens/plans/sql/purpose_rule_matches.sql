WITH rules_in AS (SELECT coalesce(payment_purpose_pattern, 'null') AS p FROM purpose_rules WHERE asnu_code_fk = '9000' AND tax_doc_type_code = 'sheet_302' AND use_type = 'INCLUDE')
SELECT s.* FROM (SELECT * FROM eks_postings WHERE asnu_code_fk = '9000' AND partition_dt BETWEEN TIMESTAMPTZ '2023-04-01 00:00:00+00' AND TIMESTAMPTZ '2024-09-30 00:00:00+00') s WHERE EXISTS (SELECT 1 FROM rules_in r WHERE s.payment_purpose LIKE '%' || r.p || '%' ESCAPE '\')
