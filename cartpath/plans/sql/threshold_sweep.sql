SELECT channel, CAST(t.threshold AS INTEGER) AS threshold, count(*) AS closed_paths,
       count(*) FILTER (WHERE purchase_path_length > t.threshold) AS paths_over
FROM closed CROSS JOIN range(0, 31) t(threshold)
GROUP BY channel, t.threshold
