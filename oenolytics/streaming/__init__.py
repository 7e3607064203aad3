"""Structured Streaming jobs: tables read as streams in stored order.

Every job keeps its progress (and aggregation state) in a checkpoint folder, so
a stopped job resumes where it stopped without losing or recounting rows.
Results are kept in snapshot tables that each micro-batch upserts by key;
a replayed micro-batch rewrites the same version, so replays add nothing twice.
"""
