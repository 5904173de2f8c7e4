"""Batch jobs. Each reads its inputs, runs operators and publishes all its outputs in one commit."""
