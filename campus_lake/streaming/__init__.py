"""Incremental maintenance: snapshot merges and Structured Streaming jobs over landed snapshots."""
