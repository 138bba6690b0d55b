select distinct on (match_id, player_id) * from match_lineups order by lineup_id desc
