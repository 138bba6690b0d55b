with sides as (
    select request_id as id, team_stats as h, away_stats as a,
        isfinite(team_stats.xg) and isfinite(away_stats.xg) as has_xg,
        if(has_xg, team_stats.xg, 0) as home_xg,
        if(has_xg, away_stats.xg, 0) as away_xg
    from ${checked_requests}
    where status = 'ok' and on_match
)
select id as request_id, * exclude (id) from ${features_of_sides}
