-- All conversion rows.
-- uses: conversion_names
SELECT * FROM inapp_events SEMI JOIN conversion_names USING (event_name)
