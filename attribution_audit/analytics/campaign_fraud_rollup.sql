-- Counts and rates at every level from the slice to the ad.
-- uses: segment_all
SELECT
    *,
    round(fraud / (total + 1e-4), 4) * 100 AS fraud_pct,
    round(organic_fraud / (total + 1e-4), 4) * 100 AS organic_fraud_pct
FROM (
    SELECT
        region, model, os, event_name, depth,
        if(depth >= 1, partner, NULL) AS partner,
        if(depth >= 2, media_source, NULL) AS media_source,
        if(depth >= 3, campaign_id, NULL) AS campaign_id,
        if(depth >= 4, adset_id, NULL) AS adset_id,
        if(depth >= 5, ad_id, NULL) AS ad_id,
        count(*) AS total,
        count(fraud_reason) AS fraud,
        count(*) FILTER (rejected_reason_value = 'organic') AS organic_fraud
    FROM (SELECT unnest(range(6)) AS depth, * FROM segment_all)
    GROUP BY ALL
)
