-- Each partner's ten sites with the most fraud.
-- uses: judged_conversions
SELECT
    *,
    row_number() OVER ranking AS position,
    sum(fraud) OVER ranking / sum(fraud) OVER (PARTITION BY os, partner) AS cumulative_share
FROM (
    SELECT os, partner, site_id, count(*) AS total, count(*) FILTER (is_fraud) AS fraud
    FROM judged_conversions
    WHERE partner IS NOT NULL AND site_id IS NOT NULL
    GROUP BY ALL
)
WHERE fraud > 0
WINDOW ranking AS (PARTITION BY os, partner ORDER BY fraud DESC, total, site_id)
QUALIFY position <= 10
