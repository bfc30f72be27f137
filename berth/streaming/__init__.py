"""Streaming jobs that keep passenger results current and survive restarts."""
