"""Structured Streaming versions of the trip pipeline: landed files arrive as a stream."""
