WITH main AS (
  SELECT DISTINCT * FROM ekp_postings
  WHERE asnu_code_fk = '6000' AND (substr(dt_account, 1, 5) IN ('91704', '91803') OR substr(kt_account, 1, 5) IN ('91704', '91803'))
  UNION ALL
  SELECT DISTINCT * FROM eks_postings
  WHERE asnu_code_fk = '9000' AND (substr(dt_account, 1, 5) IN ('91703', '91704', '91803') OR substr(kt_account, 1, 5) IN ('91703', '91704', '91803'))
),
unmatched AS (
  SELECT *, string_split(payment_purpose, ' ') AS words FROM main m
  WHERE partition_dt BETWEEN TIMESTAMPTZ '2023-04-01 00:00:00+00' AND TIMESTAMPTZ '2024-09-30 00:00:00+00' AND payment_purpose IS NOT NULL
    AND NOT EXISTS (
      SELECT 1 FROM purpose_rules r
      WHERE r.asnu_code_fk = m.asnu_code_fk AND r.tax_doc_type_code = 'sheet_302' AND r.use_type = 'INCLUDE'
        AND m.payment_purpose LIKE '%' || coalesce(r.payment_purpose_pattern, 'null') || '%' ESCAPE '\')
),
placed AS (SELECT *, unnest(range(1, len(words) - 1)) AS i FROM unmatched),
found AS (
  SELECT DISTINCT asnu_code_fk, id_pk, docum_id, dt_amount, words[i] || ' ' || words[i + 1] || ' ' || words[i + 2] AS phrase
  FROM placed WHERE words[i] <> '' AND words[i + 1] <> '' AND words[i + 2] <> ''
)
SELECT asnu_code_fk, phrase, count(*) AS postings, count(DISTINCT docum_id) AS documents, sum(dt_amount) AS dt_amount_total
FROM found GROUP BY ALL
