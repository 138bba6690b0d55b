select 'seasons' as table_name, count(*) as n_rows from seasons
union all select 'teams', count(*) from teams
union all select 'players', count(*) from players
union all select 'team_seasons', count(*) from team_seasons
union all select 'league_matches', count(*) from league_matches
union all select 'match_lineups', count(*) from match_lineups
union all select 'match_events', count(*) from match_events
union all select 'app_users', count(*) from app_users
union all select 'user_follows', count(*) from user_follows
union all select 'user_predictions', count(*) from user_predictions
