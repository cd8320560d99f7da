"""Structured Streaming jobs that incrementally update tables from new exports and measurements.

Measurements may arrive years late, so no job uses a watermark or drops late data.
Writes are versioned by batch id, which makes replays after a restart idempotent.
"""
