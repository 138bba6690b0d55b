with sent as (
    select request_id, by_admin, season_id, team_id as home_team_id, away_team_id, payload.*
    from ${distinct_requests}
    where route = 'create_match'
),
judged as (
    select *,
        case
            when not by_admin then 'forbidden'
            when season_id is null or home_team_id is null or away_team_id is null or match_date is null
                or length(venue) > 100 or least(home_score, away_score, attendance) < 0
                or greatest(abs(home_xg), abs(away_xg)) >= 99.995 then 'invalid'
            when home_team_id not in (select team_id from teams) or away_team_id not in (select team_id from teams)
                then 'unknown_team'
            when season_id not in (select season_id from seasons) then 'unknown_season'
            else 'created'
        end as status
    from sent
),
created as (
    select request_id, season_id, home_team_id, away_team_id, match_date, home_score, away_score,
        try_cast(home_xg::text as decimal(4, 2)) as home_xg, try_cast(away_xg::text as decimal(4, 2)) as away_xg
    from judged
    where status = 'created'
)
select * from (select request_id, status from judged) left join created using (request_id)
