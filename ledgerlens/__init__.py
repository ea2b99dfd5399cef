"""ledgerlens: rule-driven tax reports over double-entry ledger postings, on Spark.

The package turns a bank's postings extracts into the sheet 30.2 tax report:
it scopes postings by source system and period, selects them by account masks
and payment-purpose rules, carries agreement details across related postings,
looks up effective-dated offices, removes duplicates deterministically and
writes a fixed-schema Parquet report. Every step is a DataFrame transformation.
"""

from ledgerlens.plans.reports import build_report, ekp_report, eks_report, monthly_reports, run_report

__all__ = ["build_report", "ekp_report", "eks_report", "monthly_reports", "run_report"]
