select match_id, m.season_id,
    if(bool_or(other.season_id = m.season_id), m.season_id, min(other.season_id)) as derived_season_id,
    count(other.season_id) as n_candidates,
    case when derived_season_id = m.season_id then 'agrees' when n_candidates > 0 then 'other_season' else 'no_season'
    end as status
from league_matches m
left join seasons filed on filed.season_id = m.season_id
left join seasons other
    on other.league_id = filed.league_id and match_date::date between other.start_date and other.end_date
group by match_id, m.season_id
