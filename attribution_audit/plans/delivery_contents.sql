-- The rows and partners in each delivered table of each variant.
-- uses: downloaded_user_events, downloaded_segments, partner_list, partner_event_grid
SELECT
    region, model, table_name,
    count(*) AS row_count, count(partner) AS partner_rows, count(DISTINCT partner) AS partners
FROM (
    SELECT region, model, partner, 'user_events' AS table_name FROM downloaded_user_events
    UNION ALL SELECT region, model, partner, 'partner_segments' FROM downloaded_segments
    UNION ALL SELECT region, model, partner, unnest(['partner_list', 'partner_pivot']) FROM partner_list
    UNION ALL SELECT region, model, 'Total', 'partner_pivot' FROM partner_list GROUP BY region, model, os
    UNION ALL SELECT region, model, partner, 'partner_summary' FROM partner_event_grid
    UNION ALL SELECT region, model, partner, unnest(repeat(['partner_chart_series'], 3)) FROM partner_event_grid
)
GROUP BY ALL
