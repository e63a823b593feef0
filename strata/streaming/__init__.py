"""File-stream ingestion with checkpointed, exactly-once writes."""
