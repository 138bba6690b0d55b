with sent as (
    select request_id, turn, by_admin, payload.*,
        payload.team_name is null or length(payload.logo_url) > 255
            or greatest(length(payload.team_name), length(payload.stadium_name), length(payload.city)) > 100 as invalid
    from ${distinct_requests}
    where route = 'create_team'
)
select request_id, team_name, founded_year, stadium_name, city,
    case
        when not by_admin then 'forbidden'
        when invalid then 'invalid'
        when team_name in (select team_name from teams) then 'name_taken'
        when turn > min(turn) filter (by_admin and invalid is not true) over (partition by team_name) then 'name_taken'
        else 'created'
    end as status
from sent
