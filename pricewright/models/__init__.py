"""Training, selection, persistence and scoring of price models."""
