"""Structured Streaming jobs over the ad-server event feed."""
