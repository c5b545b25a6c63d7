"""Structured Streaming jobs whose final output equals the batch operators'.

Each job checkpoints its progress, and its sink writes every micro-batch into
its own folder, overwritten when Spark replays that micro-batch after a
restart, so no row is written twice.
"""
