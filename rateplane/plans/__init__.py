"""Warehouse storage, load plans and the runnable jobs."""
