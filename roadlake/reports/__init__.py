"""Summaries, rankings and trends over silver rows."""
