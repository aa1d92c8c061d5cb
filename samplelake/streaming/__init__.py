"""Structured Streaming jobs. Each takes an ``Archive`` and a streaming DataFrame, and returns the running query.

``every`` is a trigger interval such as ``"10 seconds"``. If omitted, the job processes the available data and
stops. No job uses a watermark: the archive's aggregates are exact, so late data is never dropped.
"""
