"""Structured Streaming jobs. Each ``start_`` function returns its running query.

Extra keyword arguments are passed to the query's trigger, for example ``availableNow=True`` or
``processingTime="10 seconds"``.
"""
