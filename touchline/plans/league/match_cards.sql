with cards as (select * exclude (staff) from teams)
select match_id, match_date, season_id, venue, attendance, home_score || ' - ' || away_score as score_text,
    home as home_team, away as away_team,
    row_number() over (order by match_date desc, match_id) as list_no,
    (list_no + 99) // 100 as page_no
from league_matches
join cards home on home.team_id = home_team_id
join cards away on away.team_id = away_team_id
