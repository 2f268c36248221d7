-- All conversion rows with their credited partner.
-- uses: fill_partner, conversion_names
SELECT * FROM fill_partner SEMI JOIN conversion_names USING (event_name)
