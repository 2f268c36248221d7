-- The events from the home country.
SELECT * FROM inapp_events WHERE country_code = 'RU'
