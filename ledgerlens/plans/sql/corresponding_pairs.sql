WITH scope AS (SELECT * FROM eks_postings WHERE asnu_code_fk = '9000' AND partition_dt BETWEEN TIMESTAMPTZ '2023-04-01 00:00:00+00' AND TIMESTAMPTZ '2024-09-30 00:00:00+00'),
directions AS (
  SELECT dt_account AS template_account, substr(kt_account, 1, 3) AS corresp_prefix FROM scope
  WHERE dt_account LIKE '47423________55' AND substr(kt_account, 1, 3) IN ('445', '446', '447', '448', '449', '450', '451', '452', '453', '454', '455', '456', '457')
  UNION ALL
  SELECT kt_account, substr(dt_account, 1, 3) FROM scope
  WHERE kt_account LIKE '47423________55' AND substr(dt_account, 1, 3) IN ('445', '446', '447', '448', '449', '450', '451', '452', '453', '454', '455', '456', '457')
)
SELECT template_account, corresp_prefix, count(*) AS postings FROM directions GROUP BY template_account, corresp_prefix
