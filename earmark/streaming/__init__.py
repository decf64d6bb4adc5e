"""Streaming jobs. Each call processes the files added since the last call with the same ``output``.

No rows are dropped by a watermark: late rows are included, and redelivered rows are deduplicated.
"""
