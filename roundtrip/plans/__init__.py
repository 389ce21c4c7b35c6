"""End-to-end jobs composed from the operators."""

from roundtrip.plans.book import DEFAULT_FROM_DATE, TradeBook

__all__ = ["DEFAULT_FROM_DATE", "TradeBook"]
