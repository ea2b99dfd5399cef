WITH own AS (
  SELECT DISTINCT ON (id_pk) * FROM ekp_postings WHERE asnu_code_fk = '6000'
  UNION ALL
  SELECT DISTINCT ON (id_pk) * FROM eks_postings WHERE asnu_code_fk = '9000'
),
activities AS (
  SELECT asnu_code_fk, id_pk, value_date, dt_account AS account, kt_account AS other FROM own
  UNION ALL
  SELECT asnu_code_fk, id_pk, value_date, kt_account, dt_account FROM own WHERE dt_account IS DISTINCT FROM kt_account
),
marked AS (
  SELECT *, coalesce(value_date - lag(value_date) OVER w >= INTERVAL 24 HOURS, true) AS begins
  FROM activities WHERE account IS NOT NULL AND value_date IS NOT NULL WINDOW w AS (PARTITION BY asnu_code_fk, account ORDER BY value_date, id_pk)
),
numbered AS (SELECT *, count(*) FILTER (begins) OVER (PARTITION BY asnu_code_fk, account ORDER BY value_date, id_pk) AS burst FROM marked)
SELECT asnu_code_fk, account, min(value_date) AS burst_start, max(value_date) AS burst_end, count(*) AS postings, count(DISTINCT other) AS counterparties
FROM numbered GROUP BY asnu_code_fk, account, burst HAVING count(*) >= 3
