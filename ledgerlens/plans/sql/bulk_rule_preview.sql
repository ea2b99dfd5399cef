WITH new_rules AS (
  SELECT DISTINCT payment_purpose AS p FROM ekp_postings WHERE length(payment_purpose) BETWEEN 10 AND 60 AND NOT contains(payment_purpose, '\')
),
current_rules AS (
  SELECT coalesce(payment_purpose_pattern, 'null') AS p FROM purpose_rules WHERE asnu_code_fk = '9000' AND tax_doc_type_code = 'sheet_302' AND use_type = 'INCLUDE'
),
main AS (
  SELECT DISTINCT id_pk, payment_purpose FROM eks_postings
  WHERE asnu_code_fk = '9000' AND partition_dt BETWEEN TIMESTAMPTZ '2023-04-01 00:00:00+00' AND TIMESTAMPTZ '2024-09-30 00:00:00+00'
    AND (left(dt_account, 5) IN ('91703', '91704', '91803') OR left(kt_account, 5) IN ('91703', '91704', '91803'))
),
purposes AS (
  SELECT payment_purpose AS t, count(*) AS n, EXISTS (SELECT 1 FROM current_rules c WHERE payment_purpose LIKE '%' || c.p || '%' ESCAPE '\') AS known
  FROM main WHERE payment_purpose IS NOT NULL GROUP BY payment_purpose
)
SELECT r.p AS payment_purpose_pattern, CAST(coalesce(sum(n), 0) AS BIGINT) AS matches, CAST(coalesce(sum(n) FILTER (NOT known), 0) AS BIGINT) AS new_matches
FROM new_rules r LEFT JOIN purposes ON t LIKE '%' || r.p || '%'
GROUP BY r.p
