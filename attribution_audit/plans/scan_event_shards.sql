-- Every event with its shard's token and date.
SELECT
    *,
    string_split(shard_suffix, '_')[-1] AS shard_token,
    if(regexp_full_match(shard_token, '[0-9]{8}'), try_strptime(shard_token, '%Y%m%d')::DATE, NULL) AS shard_date
FROM inapp_events
