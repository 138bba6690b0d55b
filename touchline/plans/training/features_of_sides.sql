-- Reads `sides`: an id, and the figures of the home side `h` and the away side `a`.
select id, coalesce(columns(* exclude (id)), 0)::double
from (
    select id,
        1 as home_advantage,
        h.points / hn as home_form, a.points / an as away_form,
        h.gf / hn as home_attack, a.gf / an as away_attack,
        h.ga / hn as home_defense, a.ga / an as away_defense,
        h.gd / hn as home_gd_per_game, a.gd / an as away_gd_per_game,
        h.wins / hn as home_win_rate, a.wins / an as away_win_rate,
        h.points::double - a.points as points_diff,
        h.gd::double - a.gd as gd_diff,
        home_form - away_form as form_diff,
        home_attack - away_attack as attack_diff,
        home_defense - away_defense as defense_diff,
        h.points as home_points, a.points as away_points, h.gd as home_gd, a.gd as away_gd,
        home_xg - away_xg as xg_diff, home_xg as home_xg_per_match, away_xg as away_xg_per_match
    from (
        select *,
            nullif(h.wins::double + h.draws + h.losses + 1, 0) as hn,
            nullif(a.wins::double + a.draws + a.losses + 1, 0) as an
        from sides
    )
)
