-- Every combination of attribute values that is frequent in fraud and at least twice as risky as average.
-- uses: judged_conversions
WITH combinations AS (
    SELECT
        media_source, site_id, country_code, carrier, match_type, attributed_touch_type, ad_type,
        7 - bit_count(
            grouping(media_source, site_id, country_code, carrier, match_type, attributed_touch_type, ad_type)
        )::BIGINT AS width,
        count(*) AS total,
        count(*) FILTER (is_fraud) AS fraud
    FROM judged_conversions
    GROUP BY CUBE (media_source, site_id, country_code, carrier, match_type, attributed_touch_type, ad_type)
)
SELECT * EXCLUDE (all_total, all_fraud), (fraud / total) / (all_fraud / all_total) AS lift
FROM (SELECT *, max(total) OVER () AS all_total, max(fraud) OVER () AS all_fraud FROM combinations)
WHERE width > 0
    AND width = list_count([media_source, site_id, country_code, carrier, match_type, attributed_touch_type, ad_type])
    AND fraud >= 5 AND 100 * fraud >= all_fraud AND fraud * all_total >= 2 * total * all_fraud
