WITH own AS (
  SELECT DISTINCT ON (id_pk) * FROM ekp_postings WHERE asnu_code_fk = '6000'
  UNION ALL
  SELECT DISTINCT ON (id_pk) * FROM eks_postings WHERE asnu_code_fk = '9000'
),
stated AS (
  SELECT asnu_code_fk, id_pk, 1 AS rank, partition_dt, dt_agreement_id_ek AS agreement_id, dt_agreement_date AS agreement_date,
         dt_agreement_date_close AS agreement_date_close, dt_agreement_type AS agreement_type FROM own
  UNION ALL
  SELECT asnu_code_fk, id_pk, 0, partition_dt, kt_agreement_id_ek, kt_agreement_date, kt_agreement_date_close, kt_agreement_type FROM own
),
ranked AS (
  SELECT *, CAST(partition_dt AT TIME ZONE 'UTC' AS DATE) AS day,
         row_number() OVER (PARTITION BY asnu_code_fk, agreement_id, CAST(partition_dt AT TIME ZONE 'UTC' AS DATE) ORDER BY id_pk DESC, rank DESC) AS place
  FROM stated WHERE agreement_id IS NOT NULL
),
runs AS (
  SELECT *, row_number() OVER (PARTITION BY asnu_code_fk, agreement_id ORDER BY day)
          - row_number() OVER (PARTITION BY asnu_code_fk, agreement_id, agreement_date, agreement_date_close, agreement_type ORDER BY day) AS run
  FROM ranked WHERE place = 1
),
begun AS (
  SELECT asnu_code_fk, agreement_id, min(day) AS valid_from, agreement_date, agreement_date_close, agreement_type
  FROM runs GROUP BY asnu_code_fk, agreement_id, run, agreement_date, agreement_date_close, agreement_type
)
SELECT asnu_code_fk, agreement_id, valid_from,
       coalesce(CAST(lead(valid_from) OVER (PARTITION BY asnu_code_fk, agreement_id ORDER BY valid_from) - INTERVAL 1 DAY AS DATE), DATE '9999-12-31') AS valid_to,
       agreement_date, agreement_date_close, agreement_type
FROM begun
