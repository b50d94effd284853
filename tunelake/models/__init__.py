"""Models for propensity scoring, user segmentation, recommendations and forecasting."""
