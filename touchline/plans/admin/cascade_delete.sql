with asked as (select * from ${distinct_requests} where by_admin),
gone_teams as (select team_id from teams where team_id in (select team_id from asked where route = 'delete_team')),
gone_players as (
    select player_id from players where player_id in (select player_id from asked where route = 'delete_player')
),
gone_matches as (
    select match_id from league_matches
    where match_id in (select match_id from asked where route = 'delete_match')
        or home_team_id in (from gone_teams) or away_team_id in (from gone_teams)
),
effects (table_name, row_key, deleted, nulled) as (
    select 'teams', team_id::text, true, false from gone_teams
    union all
    select 'players', player_id::text, player_id in (from gone_players), team_id in (from gone_teams) from players
    union all
    select 'team_seasons', team_season_id::text, team_id in (from gone_teams), false from team_seasons
    union all
    select 'league_matches', match_id::text, true, false from gone_matches
    union all
    select 'match_lineups', lineup_id::text,
        match_id in (from gone_matches) or team_id in (from gone_teams) or player_id in (from gone_players), false
    from match_lineups
    union all
    select 'match_events', concat(match_id, '/', event_id),
        match_id in (from gone_matches) or team_id in (from gone_teams), player_id in (from gone_players)
    from match_events
    union all
    select 'user_follows', concat(user_id, '/', team_id, '/', player_id),
        team_id in (from gone_teams) or player_id in (from gone_players), false
    from user_follows
    union all
    select 'user_predictions', prediction_id::text,
        false, predicted_team_id in (from gone_teams) or predicted_player_id in (from gone_players)
    from user_predictions
)
select table_name, row_key, if(deleted, 'deleted', 'nulled') as effect from effects where deleted or nulled
