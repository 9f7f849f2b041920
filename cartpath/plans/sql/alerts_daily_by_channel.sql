SELECT channel, CAST(closed_at AS DATE) AS day, count(*) AS closed_paths,
       count(*) FILTER (WHERE alert) AS alerts,
       coalesce(sum(purchase_path_length) FILTER (WHERE alert), 0) AS alert_events
FROM judged GROUP BY ALL
