"""Data quality checks on the input feeds and audits of records excluded from the monthly report."""
