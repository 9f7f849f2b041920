SELECT user_id, channel, path_id, purchase_path_length AS open_length,
       opened_at AS first_arrival_ts, last_arrival_ts,
       map_from_entries(list_filter([
           {'k': 'ADD_TO_CART', 'v': adds}, {'k': 'REMOVE_FROM_CART', 'v': removes},
           {'k': 'VIEW_PRODUCT', 'v': views}],
           lambda x: x.v > 0)) AS event_type_counts
FROM paths WHERE closed_at IS NULL
