-- The devices that are credited to a partner.
-- uses: user_events
SELECT * FROM user_events WHERE partner IS NOT NULL
