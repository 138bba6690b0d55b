select season_id,
    count(*) as n_matches,
    count(*) filter (predicted = result) as n_hits,
    count(*) filter (score_home = home_score and score_away = away_score) as n_exact_scores,
    n_hits / n_matches as hit_rate,
    avg((p_home - (result = 'H')::int) ^ 2 + (p_draw - (result = 'D')::int) ^ 2 + (p_away - (result = 'A')::int) ^ 2)
        as brier
from ${judged_forecasts}
group by season_id
