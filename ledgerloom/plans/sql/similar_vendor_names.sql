WITH trigrams AS (
  SELECT *, count(*) OVER (PARTITION BY name) AS size
  FROM (SELECT DISTINCT name, substr(name, unnest(range(1, length(name) - 1)), 3) AS trigram
        FROM (SELECT DISTINCT normalized(vendor_name) AS name FROM ap_ledger)))
SELECT a.name AS name_a, b.name AS name_b, count(*) / (a.size + b.size - count(*)) AS similarity
FROM trigrams a JOIN trigrams b ON a.trigram = b.trigram AND a.name < b.name
GROUP BY a.name, b.name, a.size, b.size HAVING similarity >= 0.75
