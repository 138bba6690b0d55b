select player_id, full_name, dob, nationality, player_position, height_cm, weight_kg, shirt_number,
    list_sort(list_distinct(coalesce(nicknames, []))) as nicknames,
    case when card.team_id is not null then card end as team,
    (row_number() over (order by player_id) + 99) // 100 as page_no
from players left join (select * exclude (staff) from teams) card on card.team_id = players.team_id
