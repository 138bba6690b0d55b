select request_id, full_name, player_position, shirt_number, team_id,
    case
        when not by_admin then 'forbidden'
        when full_name is null or length(full_name) > 150 or length(nationality) > 50
            or player_position not in ('Goalkeeper', 'Defender', 'Midfielder', 'Forward')
            or height_cm not between 1 and 249 or weight_kg not between 1 and 199 or shirt_number not between 1 and 99
            then 'invalid'
        when team_id is not null and team_id not in (select team_id from teams) then 'unknown_team'
        else 'created'
    end as status
from (select request_id, by_admin, team_id, payload.* from ${distinct_requests} where route = 'create_player')
