-- Every listed partner with every conversion.
-- uses: partner_list, conversion_names
SELECT *, unnest((SELECT list(event_name) FROM conversion_names)) AS event_name FROM partner_list
