with kept as (
    select season_id, team_id,
        coalesce(points, 0)::bigint as stored_points,
        coalesce(wins, 0)::bigint + coalesce(draws, 0) + coalesce(losses, 0) as stored_played,
        coalesce(goal_diff, 0)::bigint as stored_goal_diff
    from team_seasons
)
select season_id, team_id, stored_points, stored_played, stored_goal_diff,
    points as computed_points, played as computed_played, goal_diff as computed_goal_diff,
    stored_points - points as points_gap,
    case
        when played is null then 'stored_only'
        when stored_played is null then 'computed_only'
        when stored_points = points and stored_played = played and stored_goal_diff = goal_diff then 'agrees'
        else 'differs'
    end as status
from kept full join ${standings_from_matches} using (season_id, team_id)
