select distinct match_id, event_minute, event_type, player_id, team_id from match_events
