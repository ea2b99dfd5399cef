"""Fixed schemas of the ledger inputs and of the sheet 30.2 report.

Inputs are always read under these schemas, never inferred: inferred JSON types
turn fractional-looking ids into doubles and dates into strings, which silently
changes join and filter results.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

ID = DecimalType(38, 12)
RAW_AMOUNT = DecimalType(38, 18)
REPORT_AMOUNT = DecimalType(17, 2)


def _struct(fields: list[tuple[str, object]]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# One double-entry posting per row; debit (dt_) and credit (kt_) attributes side by side.
POSTINGS = _struct(
    [
        ("id_pk", LongType()),
        ("docum_id", ID),
        ("dt_subject_name", StringType()),
        ("kt_subject_name", StringType()),
        ("value_date", TimestampType()),
        ("payment_purpose", StringType()),
        ("dt_account", StringType()),
        ("dt_account_ek", StringType()),
        ("kt_account", StringType()),
        ("kt_account_ek", StringType()),
        ("dt_account_currency", StringType()),
        ("kt_account_currency", StringType()),
        ("dt_amount", RAW_AMOUNT),
        ("kt_amount", RAW_AMOUNT),
        ("docum_filial_ek", ID),
        ("docum_filial_dp_code", StringType()),
        ("dt_agreement_id_ek", ID),
        ("dt_agreement_number", StringType()),
        ("dt_agreement_date", DateType()),
        ("dt_agreement_date_close", DateType()),
        ("dt_account_type", StringType()),
        ("dt_agreement_type", StringType()),
        ("kt_agreement_id_ek", ID),
        ("kt_agreement_number", StringType()),
        ("kt_agreement_date", DateType()),
        ("kt_agreement_date_close", DateType()),
        ("kt_agreement_type", StringType()),
        ("kt_account_type", StringType()),
        ("document_collection", ID),
        ("document_in_fold", ID),
        ("is_check", BooleanType()),
        ("partition_dt", TimestampType()),
        ("asnu_code_fk", StringType()),
    ]
)

# Effective-dated office dimension; key (usl_div_sk, usl_div_dp_code), end date inclusive.
OFFICES = _struct(
    [
        ("usl_div_dp_code", StringType()),
        ("usl_div_sk", LongType()),
        ("usl_div_code", StringType()),
        ("usl_div_name", StringType()),
        ("start_date", DateType()),
        ("end_date", DateType()),
        ("filial_code_fk", StringType()),
    ]
)

# Payment-purpose text rules, scoped by system, report and use.
RULES = _struct(
    [
        ("id_pk", LongType()),
        ("asnu_code_fk", StringType()),
        ("tax_doc_type_code", StringType()),
        ("use_type", StringType()),
        ("payment_purpose_pattern", StringType()),
        ("start_date", DateType()),
        ("end_date", DateType()),
    ]
)

# The sheet 30.2 report: 30 nullable columns in this order.
REPORT = _struct(
    [
        ("id_pk", LongType()),
        ("dt_subject_name", StringType()),
        ("kt_subject_name", StringType()),
        ("value_date", TimestampType()),
        ("dt_account", StringType()),
        ("dt_account_ek", StringType()),
        ("kt_account", StringType()),
        ("kt_account_ek", StringType()),
        ("dt_account_currency", StringType()),
        ("kt_account_currency", StringType()),
        ("dt_amount", REPORT_AMOUNT),
        ("kt_amount", REPORT_AMOUNT),
        ("dt_is_in_sheet", BooleanType()),
        ("kt_is_in_sheet", BooleanType()),
        ("payment_purpose", StringType()),
        ("docum_id", ID),
        ("dt_agreement_id_ek", ID),
        ("dt_agreement_number", StringType()),
        ("dt_agreement_date", DateType()),
        ("dt_agreement_date_close", DateType()),
        ("kt_agreement_id_ek", ID),
        ("kt_agreement_number", StringType()),
        ("kt_agreement_date", DateType()),
        ("kt_agreement_date_close", DateType()),
        ("document_collection", ID),
        ("document_in_fold", ID),
        ("is_check", BooleanType()),
        ("partition_dt", DateType()),
        ("tax_doc_type_code", StringType()),
        ("asnu_code_fk", StringType()),
    ]
)

# Columns a report branch exposes on its own, before office lookup and conforming.
BRANCH_COLUMNS = [
    "id_pk",
    "docum_id",
    "dt_subject_name",
    "kt_subject_name",
    "dt_agreement_id_ek",
    "dt_agreement_number",
    "dt_agreement_date",
    "dt_agreement_date_close",
    "kt_agreement_id_ek",
    "kt_agreement_number",
    "kt_agreement_date",
    "kt_agreement_date_close",
    "document_collection",
    "partition_dt",
    "dt_is_in_sheet",
    "kt_is_in_sheet",
]

POSTING_COLUMNS = POSTINGS.fieldNames()

# Posting columns a report branch carries: what the report shows, plus the office keys it is looked up by.
CARRIED_COLUMNS = [c for c in POSTING_COLUMNS if c in set(REPORT.fieldNames()) | {"docum_filial_ek", "docum_filial_dp_code"}]
