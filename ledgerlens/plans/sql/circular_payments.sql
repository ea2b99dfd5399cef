WITH own AS (
  SELECT DISTINCT ON (id_pk) * FROM ekp_postings WHERE asnu_code_fk = '6000'
  UNION ALL
  SELECT DISTINCT ON (id_pk) * FROM eks_postings WHERE asnu_code_fk = '9000'
),
legs AS (
  SELECT asnu_code_fk, dt_account_currency AS currency, dt_account AS payer, kt_account AS payee, count(*) AS postings, sum(coalesce(dt_amount, 0)) AS amount
  FROM own WHERE dt_account IS NOT NULL AND kt_account IS NOT NULL GROUP BY ALL HAVING sum(coalesce(dt_amount, 0)) > 0
)
SELECT a.asnu_code_fk, a.currency, a.payer AS account_1, b.payer AS account_2, c.payer AS account_3,
       a.postings + b.postings + c.postings AS postings, least(a.amount, b.amount, c.amount) AS amount
FROM legs a
JOIN legs b ON b.payer = a.payee AND b.asnu_code_fk = a.asnu_code_fk AND b.currency IS NOT DISTINCT FROM a.currency
JOIN legs c ON c.payer = b.payee AND c.payee = a.payer AND c.asnu_code_fk = a.asnu_code_fk AND c.currency IS NOT DISTINCT FROM a.currency
WHERE a.payer < b.payer AND a.payer < c.payer AND b.payer <> c.payer
