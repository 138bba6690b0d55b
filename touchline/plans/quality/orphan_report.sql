with children as (
    select 'players' as table_name, team_id from players
    union all by name select 'team_seasons' as table_name, team_id, season_id from team_seasons
    union all by name select 'league_matches' as table_name, season_id, home_team_id, away_team_id from league_matches
    union all by name select 'match_lineups' as table_name, match_id, player_id, team_id from match_lineups
    union all by name select 'match_events' as table_name, match_id, player_id, team_id from match_events
    union all by name select 'user_follows' as table_name, user_id, team_id, player_id from user_follows
    union all by name select 'user_predictions' as table_name, user_id, season_id,
        predicted_team_id, predicted_player_id from user_predictions
)
select table_name, column_name, missing_id, count(*) as n_rows
from (unpivot children on columns(* exclude (table_name)) into name column_name value missing_id)
where case
    when column_name like '%team_id' then missing_id not in (select team_id from teams)
    when column_name like '%player_id' then missing_id not in (select player_id from players)
    when column_name = 'season_id' then missing_id not in (select season_id from seasons)
    when column_name = 'match_id' then missing_id not in (select match_id from league_matches)
    else missing_id not in (select user_id from app_users)
end
group by all
