select target_type, target_id,
    count(at_end) as n_followers,
    count(*) filter (at_start is null) as n_gained,
    count(*) filter (at_end is null) as n_lost
from (select distinct user_id, target_type, target_id, true as at_start from ${follow_switches} where turn = 0)
full join (select *, true as at_end from ${follow_requests_apply}) using (user_id, target_type, target_id)
group by target_type, target_id
