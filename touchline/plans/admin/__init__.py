"""Jobs for applying admin changes and for loading and rebuilding the database."""
