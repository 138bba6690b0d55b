"""Accounts, follows and the activity feed."""
