SELECT * EXCLUDE (feed, received_at, route) FROM (${payment_records})
