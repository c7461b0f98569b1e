WITH RECURSIVE
links AS (SELECT doc AS a, ref AS b FROM typed UNION SELECT ref, doc FROM typed),
reach(name, origin) AS (
  SELECT DISTINCT a, a FROM links WHERE a IS NOT NULL
  UNION SELECT b, origin FROM reach JOIN links ON a = name WHERE b > origin)
SELECT name AS doc_number, family, count(*) OVER (PARTITION BY family) AS family_size,
  name IN (SELECT doc FROM typed WHERE doc IS NOT NULL) AS in_ledger
FROM (SELECT name, min(origin) AS family FROM reach GROUP BY name)
