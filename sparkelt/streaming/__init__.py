"""Structured Streaming jobs: order facts and first arrivals, hourly windows
with a watermark, weather payloads and landed files.

Every query keeps its progress in a checkpoint under the shared folder and
writes through ``foreachBatch`` with idempotent merges, so a restarted query
neither loses nor repeats rows.
"""
