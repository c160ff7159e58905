"""Structured Streaming jobs that incrementally update statistics, models, features and predictions."""
