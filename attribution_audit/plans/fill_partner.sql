-- Every event with its credited partner.
SELECT * REPLACE (if(partner IS NULL AND ends_with(media_source, '_int'), media_source, partner) AS partner)
FROM inapp_events
