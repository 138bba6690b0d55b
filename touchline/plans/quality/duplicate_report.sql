with keys (table_name, key) as (
    select 'seasons', [league_id::text, season_year] from seasons
    union all select 'teams', [ext_id] from teams
    union all select 'players', [ext_id] from players
    union all select 'team_seasons', [team_id::text, season_id::text] from team_seasons
    union all select 'league_matches', [home_team_id::text, away_team_id::text, match_date::text] from league_matches
    union all select 'match_lineups', [match_id::text, player_id::text] from match_lineups
    union all select 'match_events', [match_id::text, event_minute::text, event_type, player_id::text, team_id::text]
        from match_events
    union all select 'app_users', [email] from app_users
    union all select 'user_predictions', [user_id::text, season_id::text, prediction_type] from user_predictions
    union all select 'api_requests', [request_id::text] from api_requests
),
counted as (select table_name, list_count(key) = len(key) as complete, count(*) as n from keys group by table_name, key)
select table_name,
    coalesce(sum(n), 0)::bigint as n_rows,
    coalesce(sum(n) filter (not complete), 0)::bigint as n_null_key,
    count(*) filter (complete and n > 1) as n_repeated_keys,
    coalesce(sum(n - 1) filter (complete), 0)::bigint as n_surplus_rows,
    coalesce(max(n) filter (complete), 0) as max_copies
from unnest([
    'seasons', 'teams', 'players', 'team_seasons', 'league_matches', 'match_lineups', 'match_events', 'app_users',
    'user_predictions', 'api_requests'
]) names (table_name)
left join counted using (table_name)
group by table_name
