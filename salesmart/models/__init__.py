"""Prediction, estimation and scoring models trained on marketplace data."""
