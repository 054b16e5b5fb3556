"""Batch and streaming analytics over three ad-serving feeds: bids, impressions, conversions."""

__version__ = "0.1.0"
