"""Composed strategies, price cleaning and runnable jobs."""
