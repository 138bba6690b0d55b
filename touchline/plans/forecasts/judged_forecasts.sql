select *,
    case when home_score > away_score then 'H' when home_score < away_score then 'A' else 'D' end as result,
    case when p_home >= greatest(p_draw, p_away) then 'H' when p_away >= p_draw then 'A' else 'D' end as predicted
from (select season_id, home_score, away_score, forecast.* from league_matches)
where home_score is not null and away_score is not null and p_home + p_draw + p_away is not null
