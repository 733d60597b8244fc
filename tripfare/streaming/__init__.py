"""Streaming jobs over arriving trip files: incremental cleaning, keyed upsert,
running aggregates and de-duplication, with an exactly-once batch sink."""
