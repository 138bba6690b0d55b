with checks as (
    select request_id, user_id, route[7:] as target_type,
        if(route = 'check_team', team_id, player_id) as target_id, turn
    from ${distinct_requests}
    where route in ('check_team', 'check_player') and by_active_user
)
select request_id, user_id, target_type, target_id,
    coalesce(arg_max(is_on, switch.turn) filter (switch.turn < checks.turn), false) as is_following
from checks left join ${follow_switches} switch using (user_id, target_type, target_id)
group by request_id, user_id, target_type, target_id
