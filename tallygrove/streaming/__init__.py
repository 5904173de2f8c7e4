"""Structured Streaming jobs. Each maintains a store that matches the batch job's output for the rows seen so far."""
