select * exclude (event_minute) from ${feed_items}
