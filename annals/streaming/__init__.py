"""Structured Streaming jobs that incrementally maintain the batch results.

Every job produces the same final table regardless of input order or batch boundaries. No job uses
a watermark, so late rows are never dropped, and each can be stopped and restarted at any point.
"""
