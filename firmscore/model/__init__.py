"""Scoring model input preparation, training, persistence, evaluation and explanations."""
