"""Structured Streaming versions of the loads, fed by daily drops.

Drops land as Parquet under ``{landing}/{feed}/batch_date=YYYY-MM-DD/``.  Each
stream checkpoints which files it has handed to its sink, and every sink is
idempotent (a replayed micro-batch rewrites the same rows), so a stop and
restart at any point neither loses nor repeats a drop.
"""
