"""Structured Streaming jobs that incrementally update a stored table.

No job sets a watermark: door readers resend messages months late, and each message must still be counted exactly
once. State therefore grows with the stream and is kept on disk in RocksDB. The stored result doesn't depend on
arrival order, batch sizes or restarts.
"""
