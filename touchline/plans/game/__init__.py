"""The prediction game and its leaderboard."""
