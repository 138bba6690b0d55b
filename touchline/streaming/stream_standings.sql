select * exclude (team_name) from ${standings_from_matches}
