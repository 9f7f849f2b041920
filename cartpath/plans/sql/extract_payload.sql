SELECT seq, event_type, product_id, price, amount FROM events
