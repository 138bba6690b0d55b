with named as (
    select user_id, 'team' as target_type, team_id as target_id, team_name as target_name, followed_at
    from user_follows join teams using (team_id)
    union all
    select user_id, 'player', player_id, full_name, followed_at
    from user_follows join players using (player_id)
)
select user_id, target_type, target_id, target_name, min(followed_at) as followed_at,
    row_number() over (partition by user_id, target_type order by target_id) as list_no,
    count(*) over (partition by user_id, target_type) as list_size
from named
where user_id in (select user_id from app_users)
group by user_id, target_type, target_id, target_name
