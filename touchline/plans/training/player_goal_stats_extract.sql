with events as ${distinct_events},
lineups as ${latest_lineups},
seen as (select player_id, match_id from events union select player_id, match_id from lineups)
select player_id, full_name, player_position as position, nationality, shirt_number, team_name as team,
    (select count(*) from seen where seen.player_id = p.player_id) as matches_played,
    (select count(*) from events e where e.player_id = p.player_id and event_type = 'Goal') as goals_scored,
    coalesce((select avg(coalesce(minutes_played, 0)) from lineups l where l.player_id = p.player_id), 0)
        as avg_minutes,
    (select count(*) from lineups l where l.player_id = p.player_id and is_starter) as starts
from players p left join teams using (team_id)
