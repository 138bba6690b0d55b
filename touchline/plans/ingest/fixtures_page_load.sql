select * exclude (fetched_at, is_current) from ${fixture_rows} where is_current
