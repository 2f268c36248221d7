"""Scoring, clustering, pattern mining and forecasting models for traffic data."""
