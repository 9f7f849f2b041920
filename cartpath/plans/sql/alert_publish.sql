SELECT user_id AS msg_key, channel, path_id,
       '{"userId":' || to_json(user_id) || ',"channel":' || to_json(channel)
       || ',"purchasePathLength":' || CAST(purchase_path_length AS VARCHAR)
       || ',"eventTypeCounts":{'
       || array_to_string(list_transform(
              list_filter([['ADD_TO_CART', CAST(adds AS VARCHAR)], ['PURCHASE', CAST(purchases AS VARCHAR)],
                           ['REMOVE_FROM_CART', CAST(removes AS VARCHAR)], ['VIEW_PRODUCT', CAST(views AS VARCHAR)]],
                          lambda e: CAST(e[2] AS INTEGER) > 0),
              lambda e: '"' || e[1] || '":' || e[2]), ',')
       || '}}' AS value
FROM alerts
