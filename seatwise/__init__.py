"""Pricing and recurring-revenue analytics for seat-based subscriptions, on Apache Spark."""

from seatwise.policy import Policy
from seatwise.session import build_session
from seatwise.sources.store import Release
from seatwise.sources.tables import Tables

__all__ = ["Policy", "Release", "Tables", "build_session"]
