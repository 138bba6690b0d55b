with lineups as (select * from match_lineups join league_matches using (match_id)),
goals as (select * from match_events join league_matches using (match_id) where event_type = 'Goal')
select season_id, season_year,
    (select count(*) from team_seasons where season_id = s.season_id) as n_teams,
    (select count(distinct player_id) from lineups where season_id = s.season_id) as n_players,
    (select count(*) from league_matches where season_id = s.season_id) as n_matches,
    (select count(*) from lineups where season_id = s.season_id) as n_lineups,
    (select count(*) from goals where season_id = s.season_id) as n_goals
from seasons s
