-- The partner names that are stray spellings of a commoner one.
-- uses: credited_conversions
SELECT *, first(partner) OVER alike AS usual_spelling, first(conversion_rows) OVER alike AS usual_rows
FROM (SELECT partner, count(*) AS conversion_rows FROM credited_conversions WHERE partner IS NOT NULL GROUP BY ALL)
WINDOW alike AS (PARTITION BY lower(strip_accents(trim(partner, ' '))) ORDER BY conversion_rows DESC, partner)
QUALIFY partner <> usual_spelling
