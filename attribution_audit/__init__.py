"""Mobile attribution and fraud reconciliation on Spark."""

from attribution_audit.settings import Period, ReportSettings

__all__ = ["Period", "ReportSettings"]
