"""Preprocessing, the seven model families and time-series hyperparameter tuning."""
