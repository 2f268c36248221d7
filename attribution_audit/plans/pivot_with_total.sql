-- The pivot's partner rows and total rows.
-- uses: partner_pivot, pivot_total_row
SELECT region, model, os, partner, false AS is_total, * EXCLUDE (region, model, os, partner) FROM partner_pivot
UNION ALL
SELECT region, model, os, partner, true, * EXCLUDE (region, model, os, partner) FROM pivot_total_row
