WITH scope AS (SELECT * FROM ekp_postings WHERE asnu_code_fk = '6000' AND partition_dt BETWEEN TIMESTAMPTZ '2023-04-01 00:00:00+00' AND TIMESTAMPTZ '2024-09-30 00:00:00+00' UNION ALL BY NAME SELECT * FROM eks_postings WHERE asnu_code_fk = '9000' AND partition_dt BETWEEN TIMESTAMPTZ '2023-04-01 00:00:00+00' AND TIMESTAMPTZ '2024-09-30 00:00:00+00'),
rules_in AS (
  SELECT id_pk, asnu_code_fk, payment_purpose_pattern FROM purpose_rules
  WHERE asnu_code_fk IN ('6000', '9000') AND tax_doc_type_code = 'sheet_302' AND use_type = 'INCLUDE'
)
SELECT r.id_pk, r.asnu_code_fk, r.payment_purpose_pattern,
       (SELECT count(*) FROM scope s WHERE s.asnu_code_fk = r.asnu_code_fk
          AND s.payment_purpose LIKE '%' || coalesce(r.payment_purpose_pattern, 'null') || '%' ESCAPE '\') AS matches
FROM rules_in r
