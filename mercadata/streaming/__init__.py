"""Incremental versions of silver orders and the reviews fact, on Structured Streaming."""
