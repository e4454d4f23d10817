"""Structured Streaming jobs: landed files and staging rows read as streams."""
