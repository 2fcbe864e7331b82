"""Structured Streaming jobs over the county message log: landing, de-duplication,
keyed upserts and event-time aggregates, all checkpointed so a restart resumes
without lost or repeated rows."""
