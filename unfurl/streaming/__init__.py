"""Structured Streaming jobs: change feeds and arriving export files applied to targets."""
