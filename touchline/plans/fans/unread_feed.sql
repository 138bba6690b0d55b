select user_id,
    row_number() over (partition by user_id order by item.created_at desc, related_match_id, event_id nulls first)
        as feed_no,
    activity_type, related_match_id, event_id, item.created_at,
    count(*) over (partition by user_id) as n_unread
from ${feed_items} item join app_users using (user_id)
where last_login is null or last_login < item.created_at
