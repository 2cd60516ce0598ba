"""Readers and writers: parquet/CSV/ORC tables, keyed tables and topics."""
