"""Restartable Structured Streaming jobs that process incoming tickets, files and predictions."""
