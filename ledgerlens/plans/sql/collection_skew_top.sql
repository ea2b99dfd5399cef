WITH sizes AS (
  SELECT asnu_code_fk, document_collection, count(*) AS postings FROM (SELECT * FROM ekp_postings WHERE asnu_code_fk = '6000' AND partition_dt BETWEEN TIMESTAMPTZ '2023-04-01 00:00:00+00' AND TIMESTAMPTZ '2024-09-30 00:00:00+00' UNION ALL BY NAME SELECT * FROM eks_postings WHERE asnu_code_fk = '9000' AND partition_dt BETWEEN TIMESTAMPTZ '2023-04-01 00:00:00+00' AND TIMESTAMPTZ '2024-09-30 00:00:00+00') WHERE document_collection IS NOT NULL
  GROUP BY asnu_code_fk, document_collection
)
SELECT * FROM (
  SELECT asnu_code_fk, CAST(row_number() OVER (PARTITION BY asnu_code_fk ORDER BY postings DESC, document_collection) AS INTEGER) AS rank,
         document_collection, postings FROM sizes
) WHERE rank <= 20
