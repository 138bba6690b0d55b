with since_last_unfollow as (
    select * from ${follow_switches}
    qualify turn > coalesce(max(turn) filter (not is_on) over (partition by user_id, target_type, target_id), -1)
)
select distinct on (user_id, target_type, target_id) user_id, target_type, target_id, followed_at
from since_last_unfollow
order by turn, followed_at nulls last
