SELECT draft_name, class_name AS old_class, new_class, count(*) AS row_count,
  count(DISTINCT vendor) AS vendor_count, sum(amount_value) AS total
FROM (
  SELECT *, coalesce((
    SELECT r.class_name FROM rule_drafts r
    WHERE r.draft_name = drafts.draft_name AND list_contains(txn_types, canonical_type)
      AND coalesce(list_contains(account_codes, account_code), false) != coalesce(is_negated, false)
    ORDER BY precedence, rule_id LIMIT 1), 'other') AS new_class
  FROM reportable, (SELECT DISTINCT draft_name FROM rule_drafts) drafts)
GROUP BY ALL
