"""Structured Streaming versions of the jobs: files landing in staging folders are
loaded, audited, applied as deletes or exported as they arrive, with stream
progress kept in a checkpoint so a restart neither loses nor repeats rows."""
