SELECT vendor, count(*) AS estimated_rows, (SELECT count(vendor) FROM typed) AS total_rows
FROM typed WHERE vendor IS NOT NULL GROUP BY vendor
HAVING 100 * count(*) >= (SELECT count(vendor) FROM typed)
