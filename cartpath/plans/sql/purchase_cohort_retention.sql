SELECT f.cohort_week, CAST(datediff('day', f.cohort_week, w.week) // 7 AS INTEGER) AS week_number, f.cohort_users,
       count(DISTINCT b.user_id) AS buyers, count(DISTINCT b.user_id) / f.cohort_users AS retention
FROM (SELECT cohort_week, count(*) AS cohort_users, list(user_id) AS users
      FROM (SELECT user_id, CAST(date_trunc('week', min(arrival_ts)) AS DATE) AS cohort_week FROM events WHERE event_type = 'PURCHASE' GROUP BY user_id)
      GROUP BY cohort_week) f
JOIN (SELECT CAST(unnest(weeks) AS DATE) AS week
      FROM (SELECT generate_series(date_trunc('week', min(arrival_ts)), max(arrival_ts), INTERVAL 7 DAY) AS weeks FROM events WHERE event_type = 'PURCHASE')) w ON w.week >= f.cohort_week
LEFT JOIN (SELECT user_id, CAST(date_trunc('week', arrival_ts) AS DATE) AS week FROM events WHERE event_type = 'PURCHASE') b
  ON b.week = w.week AND list_contains(f.users, b.user_id)
GROUP BY f.cohort_week, w.week, f.cohort_users
