-- The tracker's own columns of every event.
SELECT * EXCLUDE (ingest_seq, os, shard_suffix) FROM inapp_events
