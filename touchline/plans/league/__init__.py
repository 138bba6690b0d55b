"""League tables, scorer leaderboards, match lists and directories."""
