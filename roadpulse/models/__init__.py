"""Prediction and scoring models trained on vehicle reports."""
