"""Structured Streaming jobs over landed observation lines and user lookups.

Each job reads a stream (files landing in a folder), and writes every
micro-batch with ``foreachBatch`` in a way that is safe to repeat: rows are
keyed by their landed line (or request id) and a batch only adds keys that
are not stored yet, and merges recompute from stored state.  With the
checkpoint recording which files each batch took, a restart after a stop at
any point resumes without losing or doubling a row.
"""
