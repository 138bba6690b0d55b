select user_id, 'team' as target_type, team_id as target_id, 0 as turn, true as is_on, followed_at
from user_follows where team_id is not null
union all
select user_id, 'player', player_id, 0, true, followed_at from user_follows where player_id is not null
union all
select user_id, split_part(route, '_', 2), if(route like '%team', team_id, player_id), turn, route like 'follow%',
    received_at
from ${distinct_requests}
where by_active_user and (
    route in ('unfollow_team', 'unfollow_player')
    or route = 'follow_team' and team_id in (select team_id from teams)
    or route = 'follow_player' and player_id in (select player_id from players)
)
