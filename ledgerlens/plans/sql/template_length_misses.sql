WITH scope AS (SELECT * FROM eks_postings WHERE asnu_code_fk = '9000' AND partition_dt BETWEEN TIMESTAMPTZ '2023-04-01 00:00:00+00' AND TIMESTAMPTZ '2024-09-30 00:00:00+00'),
accounts AS (
  SELECT dt_account AS account FROM scope
  UNION ALL
  SELECT kt_account FROM scope WHERE kt_account IS DISTINCT FROM dt_account
)
SELECT account, CAST(length(account) AS INTEGER) AS length, count(*) AS postings FROM accounts
WHERE account LIKE '47423%' AND account LIKE '%55' AND length(account) <> 15
GROUP BY account
