with staff_members as (
    select team_id, team_name, unnest(staff) as person, generate_subscripts(staff, 1) as place from teams
)
select team_id, team_name, 'player' as member_type,
    row_number() over (partition by team_id order by player_id) as list_no,
    player_id, full_name, dob, nationality, player_position as job_title
from players join teams using (team_id)
union all
select team_id, team_name, 'staff', row_number() over (partition by team_id order by place),
    null, person.full_name, person.dob, person.nationality, person.job_title
from staff_members
where person is not null
