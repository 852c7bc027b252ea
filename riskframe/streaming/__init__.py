"""Structured Streaming jobs: request scoring, event-time request counts and windowed drift."""
