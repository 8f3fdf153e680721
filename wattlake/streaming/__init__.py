"""Structured Streaming jobs: publishing hub events, landing broker messages, live views and alerts."""
