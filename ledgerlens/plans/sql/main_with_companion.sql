WITH scope AS (SELECT * FROM ekp_postings WHERE asnu_code_fk = '6000' AND partition_dt BETWEEN TIMESTAMPTZ '2023-04-01 00:00:00+00' AND TIMESTAMPTZ '2024-09-30 00:00:00+00'),
companions AS (
  SELECT DISTINCT document_collection, partition_dt FROM scope
  WHERE NOT (substr(dt_account, 1, 5) IN ('45918', '47425', '60324')) OR NOT (substr(kt_account, 1, 5) IN ('45918', '47425', '60324'))
)
SELECT m.* FROM scope m
WHERE (substr(m.dt_account, 1, 5) IN ('91704', '91803') OR substr(m.kt_account, 1, 5) IN ('91704', '91803'))
  AND EXISTS (SELECT 1 FROM companions c WHERE c.document_collection = m.document_collection AND c.partition_dt = m.partition_dt)
