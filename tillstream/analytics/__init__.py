"""Batch analytics on archived sales and warehouse tables."""
