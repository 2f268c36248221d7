-- Every conversion event once.
-- uses: filter_conversions
SELECT DISTINCT * EXCLUDE (ingest_seq, shard_suffix) FROM filter_conversions
