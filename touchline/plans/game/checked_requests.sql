with sent as (
    select *,
        route like '%match' as on_match,
        if(on_match, [team_id, away_team_id], [team_id]) as needed_teams,
        if(on_match, [team_stats, away_stats], [team_stats]) as needed_stats
    from ${distinct_requests}
    where route in ('pick_match', 'pick_season', 'predict_match', 'predict_season')
)
select *,
    case
        when route like 'pick%' and not by_active_user then 'no_user'
        when list_count(needed_teams) < len(needed_teams)
            or list_bool_or([
                list_count([s.points, s.wins, s.draws, s.losses, s.gf, s.ga, s.gd]) < 7
                or s.wins::bigint + s.draws + s.losses = -1
                for s in needed_stats
            ])
            or not on_match and -1 in (team_stats.gf, team_stats.ga)
            or route = 'pick_match' and coalesce(predicted_outcome, '') not in ('H', 'D', 'A')
            or route = 'pick_season' and (predicted_points is null or predicted_position is null)
            then 'invalid'
        when team_id not in (select team_id from teams) or on_match and away_team_id not in (select team_id from teams)
            then 'unknown_team'
        else 'ok'
    end as status
from sent
