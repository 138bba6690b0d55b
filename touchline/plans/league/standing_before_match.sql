with history as (
    select now.match_id, now.side, now.team_id, past.scored, past.conceded,
        case when past.scored > past.conceded then 3 when past.scored = past.conceded then 1 else 0 end as earned,
        row_number() over (
            partition by now.match_id, now.side order by past.match_date desc, past.match_id desc, past.side
        ) as age
    from ${appearances} now
    left join ${appearances} past
        on past.season_id = now.season_id and past.team_id = now.team_id and past.match_date < now.match_date
        and past.scored is not null and past.conceded is not null
)
select match_id, side, team_id,
    count(scored) as played,
    count(*) filter (scored > conceded) as wins,
    count(*) filter (scored = conceded) as draws,
    count(*) filter (scored < conceded) as losses,
    coalesce(sum(scored), 0)::bigint as goals_for,
    coalesce(sum(conceded), 0)::bigint as goals_against,
    goals_for - goals_against as goal_diff,
    sum(earned)::bigint as points,
    (sum(earned) filter (age <= 5))::bigint as form_points
from history
group by match_id, side, team_id
