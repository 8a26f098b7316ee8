"""Estimation, forecasting and scoring models."""
