"""Structured Streaming jobs over the telematics feed and the keyed event table."""
