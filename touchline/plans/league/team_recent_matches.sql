select a.team_id, match_id,
    row_number() over (partition by a.team_id order by match_date desc, match_id)::int as recent_no,
    match_date, side, opponent_id, opponent.team_name as opponent_name, scored as goals_for, conceded as goals_against
from ${appearances} a
semi join teams using (team_id)
left join teams opponent on opponent.team_id = opponent_id
where side = 'H' or a.team_id <> opponent_id
qualify recent_no <= 10
