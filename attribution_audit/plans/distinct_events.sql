-- Every event once, under its first arrival.
SELECT min(ingest_seq) AS ingest_seq, * EXCLUDE (ingest_seq, shard_suffix) FROM inapp_events GROUP BY ALL
