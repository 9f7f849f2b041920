SELECT seq, event_type FROM ev_classified
WHERE (reason IS NULL OR reason IN ('unknown_event_type', 'bad_event_time'))
  AND event_type IN ('VIEW_PRODUCT', 'ADD_TO_CART', 'REMOVE_FROM_CART', 'PURCHASE')
