WITH scope AS (SELECT * FROM ekp_postings WHERE asnu_code_fk = '6000' AND partition_dt BETWEEN TIMESTAMPTZ '2023-04-01 00:00:00+00' AND TIMESTAMPTZ '2024-09-30 00:00:00+00' UNION ALL BY NAME SELECT * FROM eks_postings WHERE asnu_code_fk = '9000' AND partition_dt BETWEEN TIMESTAMPTZ '2023-04-01 00:00:00+00' AND TIMESTAMPTZ '2024-09-30 00:00:00+00')
SELECT s.asnu_code_fk, s.id_pk, s.payment_purpose, r.id_pk AS rule_id, r.tax_doc_type_code
FROM scope s
JOIN purpose_rules r
  ON r.asnu_code_fk = s.asnu_code_fk AND r.use_type = 'EXCLUDE'
 AND s.payment_purpose LIKE '%' || coalesce(r.payment_purpose_pattern, 'null') || '%' ESCAPE '\'
