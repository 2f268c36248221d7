-- The conversion rows of March 2024's shards, once for each region.
-- uses: credited_conversions
SELECT unnest(CASE WHEN country_code = 'RU' THEN ['ALL', 'RU'] ELSE ['ALL'] END) AS region, *
FROM credited_conversions
WHERE string_split(shard_suffix, '_')[-1] BETWEEN '20240301' AND '20240401'
