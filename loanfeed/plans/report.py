"""The balance report: one 68-column balance record per selected loan.

Plan shape (one scan of each ledger table):

* loans -> known product and frequency (small code tables, broadcast by
  adaptive execution) -> credit line (left) -> customer (inner);
* installments -> ONE aggregation per loan giving the four aging bands, the
  19 monthly dues and the oldest arrears date together;
* payments -> ONE aggregation per loan giving the last principal and interest
  dates;
* the three per-loan results are joined on ``loan_id``. Both aggregates come
  out hash-partitioned on ``loan_id``, so only the loan side moves again.

When a narrow scope is given (one customer, one loan, the loans changed since
the last poll) the installment and payment scans are semi-joined to it before
aggregating. The scope is counted first and broadcast when it has at most
``SCOPE_BROADCAST_LIMIT`` loans, so the big scans are filtered map-side;
a larger scope is joined by shuffle.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType

from loanfeed.functions.columns import as_date, days_between, is_open_loan, sum_parts, to_cents
from loanfeed.operators.aging import DEFAULT_BANDS, band_columns, band_of
from loanfeed.operators.delinquency import days_past_due, in_arrears
from loanfeed.operators.dues import (
    DEFAULT_TAX_FACTOR,
    HORIZON_MONTHS,
    interest_due,
    month_columns,
    month_offset,
    principal_due,
    unpaid,
)
from loanfeed.operators.payments import payment_date_columns, payment_dates
from loanfeed.operators.profile import loan_profile_wide
from loanfeed.sources.schemas import MONEY


# Largest scope (in loans) broadcast to the scans; 8-byte keys, tens of MB per executor.
SCOPE_BROADCAST_LIMIT = 1_000_000


@dataclass(frozen=True)
class ReportOptions:
    """Knobs of the balance report; defaults reproduce the ledger's own report."""

    system_label: str = "CORE"
    origin_label: str = "PARTNER"
    tax_factor: object = DEFAULT_TAX_FACTOR
    bands: tuple = DEFAULT_BANDS
    # Band sums are reported in whole units; 2 keeps cents.
    band_scale: int | None = 0
    # When False the last interest date is kept only for loans that paid principal.
    independent_dates: bool = False
    # When True, installments due after the business date also carry their unaccrued interest.
    project_future_interest: bool = False
    months: int = HORIZON_MONTHS
    product_codes: dict = field(default_factory=lambda: {1007: "L24", 1008: "L25"})


# The 68 record columns, in delivery order.
RECORD_COLUMNS = [
    "FolioActualizacion",
    "SistemaOriginaActividad",
    "UsuarioOriginaActividad",
    "FechaHoraCreaRegistro",
    "NumeroPersonaElemento",
    "NumeroPersonaElementoPartner",
    "NivenAcumulado",
    "Segmento",
    "OrigenProducto",
    "IdProducto",
    "Negocio",
    "Cuenta",
    "Serie",
    "NumeroTienda",
    "TipoCuenta",
    "GrupoTasa",
    "PlazoMaximo",
    "IdentificadorPartner",
    "CuentaPartner",
    "SerieCuentaPartner",
    "NumeroSucursalPartner",
    "TipoCuentaPartner",
    "EstatusCuenta",
    "LimiteCredito",
    "PorcentajeLimiteDisponible",
    "CapacidadPago",
    "CapacidadDisponible",
    "CapacidadPagoProductoFinanciero",
    "CapacidadPagoPFUsado",
    "MotoParaDisponer",
    "SaldoCuenta",
    "VencidoCapital",
    "VencidoCapital30Dias",
    "VencidoCapital60Dias",
    "VencidoCapital90Dias",
    "VencidoCapitalMas90Dias",
    "SaldoInteresFinanciero",
    "InteresMoratorio",
    "DiasVencido",
    *[f"PagoMes{k:02d}" for k in range(HORIZON_MONTHS)],
    "NumeroTransaccion",
    "IdParcialidad",
    "FechaUltimoPagoCapital",
    "FechaUltimoPagoInteres",
    "FechaPrimerIncumplimiento",
    "PrestamoId",
    "FolioArchivoMaestro",
    "FechaHoraDatos",
    "Rfc",
    "Curp",
]
RECORD_KEY = "PrestamoId"
BAND_RECORD_COLUMNS = ["VencidoCapital30Dias", "VencidoCapital60Dias", "VencidoCapital90Dias", "VencidoCapitalMas90Dias"]


def installment_summary(installments: DataFrame, as_of: dt.date, options: ReportOptions = ReportOptions()) -> DataFrame:
    """Per loan, from one pass over its installments: aging bands, monthly dues, oldest arrears.

    Each installment is first reduced to a few per-row values (its band if
    aged, its month if unpaid and in the horizon, amounts in cents), then one
    aggregation with map-side partial sums builds every column. Band
    columns are named after the band labels and month columns ``PAGOMESnn``;
    all are zero-filled.
    """
    d = as_date(as_of)
    per_row = installments.select(
        "loan_id",
        F.when(F.col("payable_date") < d, band_of(days_between(d, F.col("payable_date")), options.bands)).alias("_band"),
        to_cents(sum_parts("cap_current", "cap_late", "cap_overdue", "cap_not_payable")).alias("_outstanding"),
        F.when(unpaid(F.col("status")), month_offset(F.col("due_date"), as_of)).alias("_month"),
        to_cents(principal_due(as_of)).alias("_principal"),
        to_cents(interest_due(as_of, options.project_future_interest)).alias("_interest"),
        F.when(in_arrears(F.col("status")), F.col("due_date")).alias("_arrears_due"),
    )
    return per_row.groupBy("loan_id").agg(
        *band_columns(F.col("_band"), F.col("_outstanding"), options.bands, options.band_scale),
        *month_columns(
            F.col("_month"), F.col("_principal"), F.col("_interest"), options.tax_factor, options.months
        ),
        F.min("_arrears_due").alias("oldest_arrears_due"),
    )


def open_loans(loans: DataFrame) -> DataFrame:
    """Loans with a known status that is not paid, cancelled or written off."""
    return loans.filter(is_open_loan(F.col("status")))


def balance_report(
    tables,
    as_of: dt.date,
    scope: DataFrame | None = None,
    options: ReportOptions = ReportOptions(),
) -> DataFrame:
    """Report rows (English names) for the open portfolio, or for the loans in ``scope``.

    ``tables`` gives ``loans``, ``installments``, ``payments``, ``customers``,
    ``credit_lines``, ``products`` and ``frequencies``. With no scope every
    open loan is reported; a scope (a ``loan_id`` column) reports exactly
    those loans whatever their status. Loans with an unknown product or
    frequency, or without a customer row, give no record.
    """
    loans = tables.loans
    installments = tables.installments
    payments = tables.payments
    if scope is None:
        loans = open_loans(loans)
    else:
        keys = scope.select("loan_id").distinct()
        # A poll's scope is usually small: counted first, it is broadcast to the
        # installment and payment scans so they are filtered before any shuffle.
        if keys.count() <= SCOPE_BROADCAST_LIMIT:
            keys = F.broadcast(keys)
        loans = loans.join(keys, "loan_id", "left_semi")
        installments = installments.join(keys, "loan_id", "left_semi")
        payments = payments.join(keys, "loan_id", "left_semi")

    profile = loan_profile_wide(
        loans, tables.credit_lines, tables.products, tables.frequencies, options.product_codes
    )
    customers = tables.customers.select("customer_id", "tax_id", "national_id", "external_person_id", "account_no")
    per_installments = installment_summary(installments, as_of, options)
    per_payments = payments.groupBy("loan_id").agg(*payment_date_columns())

    report = (
        profile.join(customers, "customer_id", "inner")
        .join(per_installments, "loan_id", "left")
        .join(per_payments, "loan_id", "left")
    )
    band_labels = [b[3] for b in options.bands]
    months = [f"PAGOMES{k:02d}" for k in range(options.months)]
    return report.select(
        "loan_id",
        "customer_id",
        "product_code",
        "branch_id",
        "term_days",
        "status_code",
        "credit_limit",
        "principal_balance",
        "overdue_principal",
        "interest_balance",
        "penalty_balance",
        "start_date",
        "first_default_date",
        "tax_id",
        "national_id",
        "external_person_id",
        "account_no",
        *[F.coalesce(F.col(b), F.lit(0).cast(MONEY)).alias(b) for b in band_labels],
        *[F.coalesce(F.col(m), F.lit(0).cast(MONEY)).alias(m) for m in months],
        days_past_due(F.col("oldest_arrears_due"), as_of).alias("days_past_due"),
        *payment_dates(
            F.col("start_date"), F.col("last_principal_paid"), F.col("last_interest_paid"), options.independent_dates
        ),
    )


def _text(value: str) -> Column:
    return F.lit(value).cast(StringType())


def generated_text(generated_at: dt.datetime) -> Column:
    """Run time as text; the clock has whole seconds, so the fraction is always zero."""
    return F.lit(generated_at.strftime("%Y-%m-%d %H:%M:%S") + ".000000")


def balance_record(report: DataFrame, generated_at: dt.datetime, options: ReportOptions = ReportOptions()) -> DataFrame:
    """Maps report rows to the 68-column delivery record, in delivery order."""
    zero = F.lit(0).cast(MONEY)
    bands = [b[3] for b in options.bands]
    if len(bands) != len(BAND_RECORD_COLUMNS):
        raise ValueError("the record has exactly four aging band columns")
    if options.months != HORIZON_MONTHS:
        raise ValueError(f"the record has exactly {HORIZON_MONTHS} monthly due columns")
    loan_text = F.col("loan_id").cast(StringType())
    cols = {
        "FolioActualizacion": _text(""),
        "SistemaOriginaActividad": _text(options.system_label),
        "UsuarioOriginaActividad": _text(options.system_label),
        "FechaHoraCreaRegistro": _text(""),
        "NumeroPersonaElemento": F.col("external_person_id"),
        "NumeroPersonaElementoPartner": F.col("external_person_id"),
        "NivenAcumulado": _text("DETALLE"),
        "Segmento": _text("PROD-FIN"),
        "OrigenProducto": _text(options.origin_label),
        "IdProducto": F.col("product_code"),
        "Negocio": F.lit(0).cast(IntegerType()),
        "Cuenta": F.col("account_no"),
        "Serie": _text(""),
        "NumeroTienda": F.col("branch_id"),
        "TipoCuenta": _text(""),
        "GrupoTasa": _text(""),
        "PlazoMaximo": F.col("term_days"),
        "IdentificadorPartner": F.col("customer_id").cast(StringType()),
        "CuentaPartner": loan_text,
        "SerieCuentaPartner": _text(""),
        "NumeroSucursalPartner": F.lit(0).cast(IntegerType()),
        "TipoCuentaPartner": _text("0"),
        "EstatusCuenta": F.col("status_code"),
        "LimiteCredito": F.col("credit_limit"),
        "PorcentajeLimiteDisponible": _text("0.00"),
        "CapacidadPago": _text("0.0"),
        "CapacidadDisponible": _text("0.0"),
        "CapacidadPagoProductoFinanciero": _text("0.0"),
        "CapacidadPagoPFUsado": _text("0.0"),
        "MotoParaDisponer": _text("0.0"),
        "SaldoCuenta": F.col("principal_balance"),
        "VencidoCapital": F.coalesce(F.col("overdue_principal"), zero),
        **{name: F.col(label) for name, label in zip(BAND_RECORD_COLUMNS, bands)},
        "SaldoInteresFinanciero": F.col("interest_balance"),
        "InteresMoratorio": F.col("penalty_balance"),
        "DiasVencido": F.col("days_past_due"),
        **{f"PagoMes{k:02d}": F.col(f"PAGOMES{k:02d}") for k in range(HORIZON_MONTHS)},
        "NumeroTransaccion": _text("0"),
        "IdParcialidad": _text(""),
        "FechaUltimoPagoCapital": F.col("last_principal_payment_date"),
        "FechaUltimoPagoInteres": F.col("last_interest_payment_date"),
        "FechaPrimerIncumplimiento": F.col("first_default_date"),
        "PrestamoId": loan_text,
        "FolioArchivoMaestro": _text(""),
        "FechaHoraDatos": generated_text(generated_at),
        "Rfc": F.col("tax_id"),
        "Curp": F.col("national_id"),
    }
    return report.select(*[cols[name].alias(name) for name in RECORD_COLUMNS])


def portfolio_balance_report(
    tables,
    as_of: dt.date,
    generated_at: dt.datetime,
    scope: DataFrame | None = None,
    options: ReportOptions = ReportOptions(),
) -> DataFrame:
    """Balance records of the open portfolio (or of ``scope``) at ``as_of``."""
    return balance_record(balance_report(tables, as_of, scope, options), generated_at, options)


def main_balances(tables, as_of: dt.date, scope: DataFrame, options: ReportOptions = ReportOptions()) -> DataFrame:
    """The figures asked for most, for the loans in ``scope`` that have a record."""
    return balance_report(tables, as_of, scope, options).select(
        "loan_id",
        "customer_id",
        "status_code",
        "credit_limit",
        "principal_balance",
        F.coalesce(F.col("overdue_principal"), F.lit(0)).cast(MONEY).alias("overdue_principal"),
        "days_past_due",
        F.col("PAGOMES00").alias("due_this_month"),
        "last_principal_payment_date",
    )
