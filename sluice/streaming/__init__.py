"""Structured Streaming forms of the loads (see :mod:`sluice.streaming.jobs`)."""
