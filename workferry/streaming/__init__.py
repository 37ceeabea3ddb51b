"""Structured Streaming jobs that incrementally update exports and verification results.

No job uses a watermark: a migration loads historical data in any order, so late rows must never be
dropped. Results are independent of micro-batch boundaries, arrival order and restarts.
"""
