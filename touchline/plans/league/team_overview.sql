select team_id, team_name,
    array(select player_id from players p where p.team_id = t.team_id order by player_id) as player_ids,
    coalesce(list_count(staff), 0) as n_staff,
    (select count(*) from team_seasons s where s.team_id = t.team_id) as n_seasons,
    list_sort(list_distinct(array(
        select league_name from team_seasons s join seasons using (season_id) where s.team_id = t.team_id
    ))) as league_names,
    (select count(distinct match_id) from ${appearances} a where a.team_id = t.team_id) as n_matches,
    (select count(distinct user_id) from user_follows f where f.team_id = t.team_id) as n_followers
from teams t
