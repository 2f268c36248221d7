-- The rows of each feed per platform and conversion.
-- uses: conversion_names
SELECT os, event_name, coalesce(e.n, 0) AS event_rows, coalesce(f.n, 0) AS fraud_rows
FROM (SELECT os, event_name, count(*) AS n FROM inapp_events GROUP BY ALL) AS e
FULL JOIN (SELECT os, event_name, count(*) AS n FROM fraud_records GROUP BY ALL) AS f USING (os, event_name)
WHERE event_name IN (SELECT event_name FROM conversion_names)
