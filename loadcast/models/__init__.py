"""Training, persistence and scoring of load forecasting models."""
