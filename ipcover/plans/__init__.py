"""Runnable jobs over a folder of tables, reconciliation and the whole range run."""
