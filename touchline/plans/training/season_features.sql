with measured as (
    select team_season_id,
        n - 1 as total_matches,
        wins / nullif(n, 0) as win_rate,
        draws / nullif(n, 0) as draw_rate,
        losses / nullif(n, 0) as loss_rate,
        goals_for / nullif(n, 0) as goals_per_match,
        goals_against / nullif(n, 0) as goals_conceded_per_match,
        goal_diff / nullif(n, 0) as goal_diff_per_match,
        points / nullif(n, 0) as points_per_match,
        wins / nullif(goals_for::double + 1, 0) as win_to_goal_ratio,
        goals_for / nullif(goals_against::double + 1, 0) as attack_defense_ratio,
        columns(['wins', 'draws', 'losses', 'goals_for', 'goals_against', 'goal_diff'])::double,
        0.4::double * wins as clean_sheets_estimate,
        (league_position <= 6)::int as is_top_6,
        (league_position >= 18)::int as is_relegation_zone,
        points,
        league_position
    from (select *, wins::double + draws + losses + 1 as n from team_seasons)
    join teams using (team_id)
    join seasons using (season_id)
    where league_id is not null
)
select coalesce(columns(*), 0) from measured
