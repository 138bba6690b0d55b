"""Denormalized datasets and features for model training."""
