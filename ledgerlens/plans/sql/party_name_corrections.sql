WITH own AS (
  SELECT DISTINCT ON (id_pk) * FROM ekp_postings WHERE asnu_code_fk = '6000'
  UNION ALL
  SELECT DISTINCT ON (id_pk) * FROM eks_postings WHERE asnu_code_fk = '9000'
),
mentions AS (
  SELECT trim(regexp_replace(lower(unnest([dt_subject_name, kt_subject_name])), '[ \t\n\r\x{00A0}]+', ' ', 'g')) AS name FROM own
),
names AS (SELECT name, count(*) AS mentions FROM mentions WHERE name <> '' GROUP BY name),
alike AS (
  SELECT a.name, b.name AS other, b.mentions
  FROM names a JOIN names b ON b.mentions > a.mentions AND abs(length(a.name) - length(b.name)) <= 1
  WHERE CASE WHEN length(a.name) = length(b.name)
             THEN len(list_filter(range(1, length(a.name) + 1), lambda i: a.name[i] <> b.name[i])) = 1
             ELSE len(list_filter(range(1, greatest(length(a.name), length(b.name)) + 1), lambda i:
                    CASE WHEN length(a.name) > length(b.name) THEN left(a.name, i - 1) || substr(a.name, i + 1) = b.name
                         ELSE left(b.name, i - 1) || substr(b.name, i + 1) = a.name END)) > 0 END
),
best AS (SELECT name, first(other ORDER BY mentions DESC, other) AS suggested FROM alike GROUP BY name)
SELECT name, n.mentions, coalesce(suggested, name) AS suggested_name FROM names n LEFT JOIN best USING (name)
