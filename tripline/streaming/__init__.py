"""Structured Streaming versions of the daily report, zone statistics, transfer status and footer audit."""
