"""Structured Streaming jobs that incrementally update lake tables as files arrive.

The jobs accept duplicates and arbitrarily late data, so none uses a watermark. Streaming state holds one row per
output key. Jobs that must track every row ID store the IDs in a date-partitioned table instead of the state store.
"""
