with written as (
    select * from ${table_counts} where table_name <> 'user_follows'
    union all select 'leagues', count(distinct league_id) from seasons
    union all select 'staff', count(member) from (select unnest(staff) as member from teams)
    union all select 'player_nicknames', count(*) from (select unnest(list_distinct(nicknames)) from players)
    union all select 'match_predictions', count(forecast) from league_matches
    union all select 'user_follows_teams', count(team_id) from (select distinct user_id, team_id from user_follows)
    union all select 'user_follows_players', count(player_id)
        from (select distinct user_id, player_id from user_follows)
),
defaulted (table_name, cells) as (
    select 'team_seasons', sum(7 - list_count([points, wins, draws, losses, goals_for, goals_against, goal_diff]))
    from team_seasons
    union all select 'match_lineups', count_if(minutes_played is null) from match_lineups
    union all select 'app_users', count_if(is_admin is null) + count_if(is_active is null) from app_users
    union all select 'user_predictions', count_if(points_earned is null) from user_predictions
)
select table_name, n_rows, coalesce(cells, 0)::bigint as n_defaulted from written left join defaulted using (table_name)
