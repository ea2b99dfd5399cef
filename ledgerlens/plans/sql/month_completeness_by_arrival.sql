WITH own AS (
  SELECT DISTINCT asnu_code_fk, id_pk, partition_dt FROM ekp_postings WHERE asnu_code_fk = '6000'
  UNION ALL
  SELECT DISTINCT asnu_code_fk, id_pk, partition_dt FROM eks_postings WHERE asnu_code_fk = '9000'
),
arrivals AS (
  SELECT '6000' AS asnu_code_fk, id_pk, min(arrived_at) AS at FROM ekp_arrivals GROUP BY id_pk
  UNION ALL
  SELECT '9000', id_pk, min(arrived_at) FROM eks_arrivals GROUP BY id_pk
),
dated AS (
  SELECT o.asnu_code_fk, CAST(date_trunc('month', o.partition_dt AT TIME ZONE 'UTC') AS DATE) AS load_month, CAST(a.at AT TIME ZONE 'UTC' AS DATE) AS arrival_day
  FROM own o LEFT JOIN arrivals a ON a.asnu_code_fk = o.asnu_code_fk AND a.id_pk = o.id_pk
),
days AS (SELECT DISTINCT * FROM dated)
SELECT d.asnu_code_fk, d.load_month, d.arrival_day,
       count(*) FILTER (x.arrival_day IS NOT DISTINCT FROM d.arrival_day) AS arrived,
       count(*) FILTER (d.arrival_day IS NULL OR x.arrival_day <= d.arrival_day) AS arrived_so_far,
       count(*) FILTER (d.arrival_day IS NULL OR x.arrival_day <= d.arrival_day) / count(*) AS share
FROM days d JOIN dated x ON x.asnu_code_fk = d.asnu_code_fk AND x.load_month = d.load_month
GROUP BY ALL
