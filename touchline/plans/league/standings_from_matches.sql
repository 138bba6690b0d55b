with records as (
    select season_id, team_id,
        count(*) as played,
        count(*) filter (scored > conceded) as wins,
        count(*) filter (scored = conceded) as draws,
        count(*) filter (scored < conceded) as losses,
        sum(scored)::bigint as goals_for,
        sum(conceded)::bigint as goals_against,
        goals_for - goals_against as goal_diff,
        3 * wins + draws as points
    from ${appearances}
    where scored is not null and conceded is not null
    group by season_id, team_id
)
select season_id, team_id, team_name,
    row_number() over (partition by season_id order by points desc, goal_diff desc, goals_for desc, team_id)::int
        as league_position,
    played, wins, draws, losses, goals_for, goals_against, goal_diff, points
from records left join teams using (team_id)
