"""Incremental updates to stored tables from change feeds.

Feeds may deliver duplicate, late or out-of-order rows. Every job in this package is safe to interrupt and rerun.
"""
