WITH own AS (
  SELECT DISTINCT * FROM ekp_postings WHERE asnu_code_fk = '6000'
  UNION ALL
  SELECT DISTINCT * FROM eks_postings WHERE asnu_code_fk = '9000'
),
sides AS (
  SELECT asnu_code_fk, dt_account AS account, dt_account_currency AS currency, partition_dt, coalesce(dt_amount, 0) AS debit, 0 AS credit FROM own
  UNION ALL
  SELECT asnu_code_fk, kt_account, kt_account_currency, partition_dt, 0, coalesce(kt_amount, 0) FROM own
),
monthly AS (
  SELECT asnu_code_fk, account, currency, CAST(date_trunc('month', partition_dt AT TIME ZONE 'UTC') AS DATE) AS month,
         sum(debit) AS debit_turnover, sum(credit) AS credit_turnover
  FROM sides WHERE account IS NOT NULL GROUP BY ALL
),
closed AS (
  SELECT *, sum(debit_turnover - credit_turnover) OVER (PARTITION BY asnu_code_fk, account, currency ORDER BY month) AS closing_balance FROM monthly
)
SELECT asnu_code_fk, account, currency, month, closing_balance - debit_turnover + credit_turnover AS opening_balance,
       debit_turnover, credit_turnover, closing_balance
FROM closed
