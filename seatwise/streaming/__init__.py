"""Structured Streaming jobs over the CRM, metering and usage feeds.

Results are independent of arrival order and batch boundaries, and late data is never dropped.
All sinks are idempotent, so replaying a batch after a failure has no effect.
"""
