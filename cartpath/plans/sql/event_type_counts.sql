SELECT user_id, channel, path_id,
       map_from_entries(list_filter([
           {'k': 'ADD_TO_CART', 'v': adds}, {'k': 'PURCHASE', 'v': purchases},
           {'k': 'REMOVE_FROM_CART', 'v': removes}, {'k': 'VIEW_PRODUCT', 'v': views}],
           lambda x: x.v > 0)) AS event_type_counts
FROM closed
