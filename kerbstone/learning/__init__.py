"""Iterative algorithms and ML models for ratings, team effects, tiers and predictions."""
