-- Each active partner's 95% Wilson interval against the fraud share of the other partners.
-- uses: partner_counts
WITH terms AS (
    SELECT
        *,
        fraud / total AS p,
        pow(1.96, 2) / total AS k,
        sqrt(k * p * (1 - p) + k * k / 4) AS spread,
        (sum(fraud) OVER slice - fraud) / nullif(sum(total) OVER slice - total, 0) AS others_share
    FROM partner_counts
    WHERE total > 0
    WINDOW slice AS (PARTITION BY region, model, os, event_name)
)
SELECT
    region, model, os, event_name, partner, fraud, total,
    if(p = 0, 0, (p + k / 2 - spread) / (1 + k)) AS share_low,
    if(p = 1, 1, (p + k / 2 + spread) / (1 + k)) AS share_high,
    others_share,
    CASE WHEN share_low > others_share THEN 'worse' WHEN share_high < others_share THEN 'better' ELSE 'unclear' END
        AS standing
FROM terms
