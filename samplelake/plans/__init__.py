"""Batch jobs. Each reads an ``Archive``, commits its changes atomically, and returns a ``JobResult``."""
