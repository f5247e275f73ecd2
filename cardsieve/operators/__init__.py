"""DataFrame -> DataFrame building blocks of the ingestion service.

Every operator takes and returns DataFrames; none reads or writes storage.
Per-file work is keyed by the file version ``(file_id, landed_at)``.
"""
