SELECT vendor, week_start, count(*) FILTER (late) AS late_rows,
  sum(if(late, 0, net)) AS on_time_net, sum(if(late, net, 0)) AS late_net,
  max(entered_at::DATE - (week_start + 6))::INT AS max_days_late
FROM (SELECT *, entered_at >= (week_start + 7)::TIMESTAMP AS late FROM reportable)
GROUP BY vendor, week_start HAVING late_rows > 0
