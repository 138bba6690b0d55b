with sides as (
    select match_id as id, result, coalesce(home_xg, 0) as home_xg, coalesce(away_xg, 0) as away_xg,
        {points: home_points, wins: home_wins, draws: home_draws, losses: home_losses, gf: home_gf, ga: home_ga,
            gd: home_gd} as h,
        {points: away_points, wins: away_wins, draws: away_draws, losses: away_losses, gf: away_gf, ga: away_ga,
            gd: away_gd} as a
    from ${match_outcomes_extract}
)
select id as match_id, result, features.* exclude (id) from ${features_of_sides} features join sides using (id)
