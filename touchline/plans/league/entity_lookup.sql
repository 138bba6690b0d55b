select distinct request_id, route[5:] as entity,
    case route when 'get_team' then r.team_id when 'get_player' then r.player_id else r.match_id end as entity_id,
    coalesce(t.team_id, p.player_id, m.match_id) is not null as found,
    coalesce(team_name, full_name) as entity_name,
    match_date,
    coalesce(t.ext_id, p.ext_id, m.ext_id) as ext_id
from api_requests r
left join teams t on t.team_id = if(route = 'get_team', r.team_id, null)
left join players p on p.player_id = if(route = 'get_player', r.player_id, null)
left join league_matches m on m.match_id = if(route = 'get_match', r.match_id, null)
where route in ('get_team', 'get_player', 'get_match')
