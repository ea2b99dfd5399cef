SELECT 'ekp_postings' AS table_name, id_pk, count(*) AS copies FROM ekp_postings GROUP BY id_pk HAVING count(*) > 1
UNION ALL
SELECT 'eks_postings', id_pk, count(*) FROM eks_postings GROUP BY id_pk HAVING count(*) > 1
