"""Structured Streaming jobs: exactly-once ingest and incrementally maintained reports."""

from cardlens.streaming.ingest import append_transactions_stream
from cardlens.streaming.monthly import monthly_summary_stream
from cardlens.streaming.rapid import rapid_transactions_stream

__all__ = ["append_transactions_stream", "monthly_summary_stream", "rapid_transactions_stream"]
