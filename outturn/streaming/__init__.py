"""Structured Streaming versions of the batch jobs.

Each micro-batch goes through the batch jobs' cleaning functions, so both modes produce the same
rows and spread a skewed project across many tasks. Ledger rows can arrive months late and must
still be processed, so no stream uses a watermark. Every job can be stopped and restarted from its
directory without losing or duplicating rows.
"""
