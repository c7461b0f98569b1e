WITH RECURSIVE
vendors AS (
  SELECT vendor, normalized(vendor) AS name, count(*) AS n, sum(if(is_reportable, net, 0)) AS net
  FROM typed WHERE vendor IS NOT NULL GROUP BY ALL),
deletions AS (
  SELECT name, place, left(name, place - 1) || substr(name, place + 1) AS rest
  FROM (SELECT DISTINCT name, unnest(range(1, length(name) + 1)) AS place
        FROM vendors WHERE length(name) >= 8)),
shortened AS (
  SELECT name, rest FROM deletions WHERE length(rest) >= 8 AND rest IN (SELECT name FROM vendors)),
links(a, b) AS (
  SELECT one.name, other.name FROM deletions one JOIN deletions other USING (place, rest)
  UNION SELECT name, rest FROM shortened UNION SELECT rest, name FROM shortened),
reach(name, origin) AS (
  SELECT DISTINCT name, name FROM vendors
  UNION SELECT b, origin FROM reach JOIN links ON a = name WHERE b > origin)
SELECT vendor, first_value(vendor) OVER (members ORDER BY n DESC, vendor) AS main_name,
  count(*) OVER members AS spellings, sum(net) OVER members AS cluster_net
FROM vendors JOIN (SELECT name, min(origin) AS origin FROM reach GROUP BY name) USING (name)
WINDOW members AS (PARTITION BY origin)
