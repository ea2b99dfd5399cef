WITH own AS (
  SELECT DISTINCT ON (id_pk) * FROM ekp_postings WHERE asnu_code_fk = '6000'
  UNION ALL
  SELECT DISTINCT ON (id_pk) * FROM eks_postings WHERE asnu_code_fk = '9000'
),
placed AS (
  SELECT s.*, (SELECT o.filial_code_fk FROM filial_map o
               WHERE o.usl_div_sk = s.docum_filial_ek AND o.usl_div_dp_code = s.docum_filial_dp_code
                 AND s.partition_dt BETWEEN (o.start_date::TIMESTAMP AT TIME ZONE 'UTC') AND (o.end_date::TIMESTAMP AT TIME ZONE 'UTC')
               ORDER BY o.start_date DESC, o.filial_code_fk LIMIT 1) AS office,
         CAST(date_trunc('month', partition_dt AT TIME ZONE 'UTC') AS DATE) AS month
  FROM own s
)
SELECT grouping(asnu_code_fk) = 1 AS all_systems, grouping(office) = 1 AS all_offices, grouping(month) = 1 AS all_months,
       asnu_code_fk, office, month, dt_account_currency AS currency, count(*) AS postings,
       count(DISTINCT CASE WHEN docum_id IS NOT NULL THEN system || ':' || docum_id END) AS documents,
       sum(dt_amount) AS dt_amount_total
FROM (SELECT *, asnu_code_fk AS system FROM placed)
GROUP BY GROUPING SETS ((asnu_code_fk, office, month, dt_account_currency), (asnu_code_fk, office, dt_account_currency), (asnu_code_fk, month, dt_account_currency),
                        (office, month, dt_account_currency), (asnu_code_fk, dt_account_currency), (office, dt_account_currency), (month, dt_account_currency), (dt_account_currency))
