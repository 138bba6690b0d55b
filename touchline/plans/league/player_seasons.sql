with involvements as (
    select match_id, player_id, event_type from ${distinct_events}
    union all
    select match_id, player_id, null from match_lineups
)
select season_id, player_id, full_name as player_name, team_name,
    count(*) filter (event_type = 'Goal') as goals,
    count(*) filter (event_type = 'Assist') as assists,
    count(distinct match_id) as matches_played
from involvements join league_matches using (match_id) join players using (player_id) left join teams using (team_id)
group by all
