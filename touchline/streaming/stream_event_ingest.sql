select * from ${distinct_events}
