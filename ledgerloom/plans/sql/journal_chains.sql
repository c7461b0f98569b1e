WITH RECURSIVE
lines AS (SELECT doc, ref FROM typed WHERE canonical_type = 'journal' AND doc IS NOT NULL),
journals AS (
  SELECT doc, min(ref) FILTER (ref IN (SELECT doc FROM lines)) AS parent FROM lines GROUP BY doc),
descent(doc, root_doc, depth) AS (
  SELECT doc, doc, 0 FROM journals WHERE parent IS NULL
  UNION ALL SELECT j.doc, root_doc, depth + 1 FROM descent d JOIN journals j ON j.parent = d.doc)
SELECT doc AS doc_number, root_doc, depth, root_doc IS NULL AS in_loop
FROM journals LEFT JOIN descent USING (doc)
