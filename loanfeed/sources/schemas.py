"""Declared schemas of the ledger, run-log and delivery-log tables."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Money on the ledger; totals over many rows get more integer digits.
MONEY = DecimalType(12, 2)
TOTAL = DecimalType(18, 2)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


_MONEY_PARTS_CAP = [("cap_current", MONEY), ("cap_late", MONEY), ("cap_overdue", MONEY), ("cap_not_payable", MONEY)]
_MONEY_PARTS_INT = [("int_accrued", MONEY), ("int_late", MONEY), ("int_overdue", MONEY), ("int_off_book", MONEY)]

SCHEMAS: dict[str, StructType] = {
    "loans": _schema(
        ("loan_id", LongType()),
        ("customer_id", LongType()),
        ("product_id", IntegerType()),
        ("branch_id", IntegerType()),
        ("credit_line_id", LongType()),
        ("frequency_id", StringType()),
        ("status", StringType()),
        ("start_date", DateType()),
        ("maturity_date", DateType()),
        ("first_default_date", DateType()),
        ("amount", MONEY),
        ("fixed_rate", MONEY),
        *_MONEY_PARTS_CAP,
        *_MONEY_PARTS_INT,
        ("pen_current", MONEY),
        ("pen_overdue", MONEY),
        ("pen_nonperforming", MONEY),
    ),
    "installments": _schema(
        ("loan_id", LongType()),
        ("installment_id", IntegerType()),
        ("status", StringType()),
        ("start_date", DateType()),
        ("due_date", DateType()),
        ("payable_date", DateType()),
        ("principal", MONEY),
        ("interest", MONEY),
        ("accrued_to_date", MONEY),
        *_MONEY_PARTS_CAP,
        *_MONEY_PARTS_INT,
    ),
    "payments": _schema(
        ("loan_id", LongType()),
        ("installment_id", IntegerType()),
        ("paid_date", DateType()),
        ("cap_ordinary", MONEY),
        ("cap_late", MONEY),
        ("cap_overdue", MONEY),
        ("int_ordinary", MONEY),
        ("int_late", MONEY),
        ("int_overdue", MONEY),
        ("transaction_no", LongType()),
    ),
    "movements": _schema(
        ("movement_id", LongType()),
        ("loan_id", LongType()),
        ("op_date", DateType()),
        ("movement_type", IntegerType()),
        ("nature", StringType()),
        ("amount", MONEY),
        ("description", StringType()),
        ("reference", StringType()),
        ("recorded_at", TimestampNTZType()),
    ),
    "customers": _schema(
        ("customer_id", LongType()),
        ("tax_id", StringType()),
        ("national_id", StringType()),
        ("external_person_id", StringType()),
        ("account_no", IntegerType()),
    ),
    "credit_lines": _schema(
        ("credit_line_id", LongType()),
        ("customer_id", LongType()),
        ("authorized", MONEY),
        ("available", MONEY),
    ),
    "loan_xref": _schema(
        ("legacy_loan_id", StringType()),
        ("loan_id", LongType()),
        ("migrated_on", DateType()),
    ),
    "products": _schema(("product_id", IntegerType()), ("description", StringType())),
    "frequencies": _schema(("frequency_id", StringType()), ("description", StringType())),
    "ledger_params": _schema(("key", StringType()), ("value", StringType())),
    "service_runs": _schema(
        ("run_id", LongType()),
        ("service_id", LongType()),
        ("ts", TimestampNTZType()),
        ("outcome", StringType()),
    ),
    "loan_month_ends": _schema(
        ("loan_id", LongType()),
        ("month_end", DateType()),
        ("days_past_due", IntegerType()),
        ("principal_balance", MONEY),
        ("amount_due", MONEY),
        ("amount_paid", MONEY),
        ("reminders", IntegerType()),
    ),
    "delivery_responses": _schema(
        ("run_id", LongType()),
        ("finished_at", TimestampNTZType()),
        ("object_key", LongType()),
        ("original_request", StringType()),
        ("end_point", StringType()),
        ("status_code", IntegerType()),
        ("reason", StringType()),
        ("text", StringType()),
        ("message", StringType()),
        ("ok", BooleanType()),
        ("elapsed_ms", LongType()),
    ),
}

# Columns that identify a row; a row missing any of them cannot be loaded.
KEY_COLUMNS: dict[str, list[str]] = {
    "loans": ["loan_id"],
    "installments": ["loan_id", "installment_id"],
    "payments": ["loan_id"],
    "movements": ["movement_id", "loan_id"],
    "customers": ["customer_id"],
    "credit_lines": ["credit_line_id"],
    "products": ["product_id"],
    "frequencies": ["frequency_id"],
    "loan_xref": ["loan_id"],
}

# Code columns normalised (trimmed, upper-cased) when a snapshot is loaded.
CODE_COLUMNS: dict[str, list[str]] = {
    "loans": ["status", "frequency_id"],
    "installments": ["status"],
    "frequencies": ["frequency_id"],
}
