with sightings as (
    select *, row_number() over (order by fetched_at, page_id, row_no) as turn
    from ${squad_page_load}
    join (select page_id, fetched_at from site_pages) using (page_id)
    join (select ext_id as team_ext_id, min(team_id) as team_id from teams group by ext_id) using (team_ext_id)
),
source as (
    select player_ext_id as ext_id, arg_min(s, turn) as oldest, arg_max(s, turn) as newest from sightings s group by 1
)
select player_id, ext_id,
    if(newest is null, full_name, newest.full_name) as full_name,
    if(newest is null, player_position, newest.player_position) as player_position,
    if(newest is null, team_id, newest.team_id) as team_id,
    if(newest is null, shirt_number, newest.shirt_number) as shirt_number,
    if(player_id is null, oldest.nationality, nationality) as nationality,
    if(player_id is null, oldest.dob, dob) as dob,
    case when player_id is null then 'inserted' when newest is null then 'kept' else 'updated' end as merge_action
from players full join source using (ext_id)
