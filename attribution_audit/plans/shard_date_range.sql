-- The events in the shards that serve March 2024.
SELECT * FROM inapp_events WHERE string_split(shard_suffix, '_')[-1] BETWEEN '20240301' AND '20240401'
