"""Composed plans: each function takes ``(spark, root)``, reads the stored tables
under ``root`` and returns the lazily planned result of one report or job."""
