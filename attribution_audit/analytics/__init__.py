"""Analyses of partners, credit rules, device journeys and the fraud feed."""
