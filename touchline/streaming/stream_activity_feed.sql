select user_id, related_match_id, event_minute, related_player_id, related_team_id, created_at
from ${feed_items}
where activity_type = 'goal'
