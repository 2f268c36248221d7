-- The sum of every pivot column, percentages included.
-- uses: partner_pivot
SELECT region, model, os, 'Total' AS partner, sum(COLUMNS(* EXCLUDE (region, model, os, partner)))
FROM partner_pivot
GROUP BY region, model, os
