with of_teams as (
    select user_id, list(team_id order by team_id) as team_ids, list(team_name order by team_id) as team_names
    from (select distinct user_id, team_id from user_follows) join teams using (team_id)
    group by user_id
),
of_players as (
    select user_id, list(player_id order by player_id) as player_ids, list(full_name order by player_id) as player_names
    from (select distinct user_id, player_id from user_follows) join players using (player_id)
    group by user_id
)
select user_id, coalesce(team_ids, []) as team_ids, coalesce(team_names, []) as team_names,
    coalesce(player_ids, []) as player_ids, coalesce(player_names, []) as player_names
from app_users left join of_teams using (user_id) left join of_players using (user_id)
