"""Training, calibration, persistence and scoring of the win prediction models."""
