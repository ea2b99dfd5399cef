WITH scope AS (
  SELECT * FROM eks_postings
  WHERE asnu_code_fk = '9000' AND partition_dt BETWEEN TIMESTAMPTZ '2023-04-01 00:00:00+00' AND TIMESTAMPTZ '2024-09-30 00:00:00+00'
),
rules_in AS (
  SELECT coalesce(payment_purpose_pattern, 'null') AS p FROM purpose_rules
  WHERE asnu_code_fk = '9000' AND tax_doc_type_code = 'sheet_302' AND use_type = 'INCLUDE'
),
folded_rules AS (
  SELECT trim(regexp_replace(lower(p), '[\s\x{00A0}\x{2007}\x{202F}\x{000B}]+', ' ', 'g')) AS p FROM rules_in
)
SELECT s.id_pk, s.payment_purpose FROM scope s
WHERE NOT EXISTS (SELECT 1 FROM rules_in r WHERE s.payment_purpose LIKE '%' || r.p || '%' ESCAPE '\')
  AND EXISTS (
    SELECT 1 FROM folded_rules r
    WHERE trim(regexp_replace(lower(s.payment_purpose), '[\s\x{00A0}\x{2007}\x{202F}\x{000B}]+', ' ', 'g')) LIKE '%' || r.p || '%' ESCAPE '\'
  )
