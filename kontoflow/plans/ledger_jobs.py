"""Ledger jobs over the raw export lines of a table folder.

Each job takes ``(spark, folder)``, where ``folder`` holds ``ledger_lines``
(one row per physical line of an export file) and ``accounts`` as Parquet,
and returns the job's result DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kontoflow.operators import bookings as bk
from kontoflow.operators import ledger_reports as rep
from kontoflow.operators import spending
from kontoflow.operators.booking_merge import merge_exports
from kontoflow.operators.booking_pairs import match_bookings
from kontoflow.operators.booking_templates import text_templates
from kontoflow.operators.ranking import add_position
from kontoflow.session import fresh_folder, read_table, stored


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "ledger_lines")


def _bookings(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    lines = _lines(spark, folder)
    return bk.valid_bookings(lines, columns) if columns else bk.valid_bookings(lines)


def ledger_report(spark: SparkSession, folder: str) -> DataFrame:
    """Net flow per month in date order, then per category in order of total.

    The report and the lines it leaves out, with their reasons, are stored as
    tables ``ledger-report`` and ``quarantine`` in the work folder.
    """
    stored(quarantine_ledger_lines(spark, folder), "quarantine")
    return stored(rep.ledger_report(_bookings(spark, folder, "month", "category", "cents")), "ledger-report")


def ledger_report_from_files(spark: SparkSession, exports: str) -> DataFrame:
    """The report of ``ledger_report`` from a folder of export text files, as a bank delivers them.

    Every line of every file counts. The report and the lines that are no
    bookings, with file name and reason, are stored in the work folder.
    """
    lines = spark.read.text(exports).select(F.col("_metadata.file_name").alias("export_name"), F.col("value").alias("line"))
    parsed = bk.parse_lines(lines)
    stored(parsed.where(~F.col("is_booking")).select("export_name", "line", "reason"), "quarantine")
    return stored(rep.ledger_report(parsed.where("is_booking").select("month", "category", "cents")), "ledger-report")


def missing_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Months for which an account's export file never arrived, one row per gap."""
    return rep.missing_exports(_lines(spark, folder))


def recurring_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Standing payments: one amount to one merchant in three or more months running."""
    return rep.recurring_payments(rep.delivered_once(_delivered_bookings(spark, folder)))


def _with_standing_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Export lines of all payments, those of the standing payments' own files included."""
    return _lines(spark, folder).unionByName(read_table(spark, folder, "standing_ledger_lines"))


def standing_payment_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Standing payments whose amount changed, with what the change costs in a year."""
    # A series holds a month however many bookings it has, so repeated lines need not be removed.
    bookings = bk.parse_lines(_with_standing_lines(spark, folder)).where("is_booking")
    return spending.standing_payment_changes(bookings)


def category_level_shifts(spark: SparkSession, folder: str) -> DataFrame:
    """Months in which spending in a category moved to a lastingly higher or lower level."""
    return spending.category_level_shifts(bk.valid_bookings(_with_standing_lines(spark, folder), ("booked", "text", "cents")))


def legacy_booking_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Bookings that both the old and the new bank interface exported, in pairs."""
    older = read_table(spark, folder, "legacy_ledger_lines").unionByName(read_table(spark, folder, "moved_ledger_lines"))
    old = bk.valid_bookings(older, ("account_id", "booked", "text", "cents"))
    return match_bookings(old, rep.delivered_once(_delivered_bookings(spark, folder)))


def account_category_month_budget(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly outflow per account and category, flagged when far above its usual level."""
    return rep.category_month_budget(rep.delivered_once(_delivered_bookings(spark, folder)))


def merchant_alias_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Report categories of current and legacy exports that are one merchant spelled differently."""
    legacy = bk.valid_bookings(read_table(spark, folder, "legacy_ledger_lines"), ("text", "cents"))
    return rep.merchant_aliases(_bookings(spark, folder, "text", "cents").unionByName(legacy))


def booking_text_templates(spark: SparkSession, folder: str) -> DataFrame:
    """The fixed wording behind each booking text, to group bookings of one kind."""
    return text_templates(_bookings(spark, folder, "text", "cents"))


def ledger_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Totals per account holder, category and month with every subtotal."""
    bookings = _bookings(spark, folder, "account_id", "category", "month", "cents")
    return rep.ledger_cube(bookings, read_table(spark, folder, "accounts"))


def ledger_monthly_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Signed net cents and booking count per booking month."""
    return rep.monthly_totals(_bookings(spark, folder, "month", "cents"))


def ledger_category_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Signed net cents per first word of the booking text, largest outflow first."""
    return rep.category_totals(_bookings(spark, folder, "category", "cents"))


def ingest_ledger_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Typed bookings, one row per distinct valid export line.

    They are stored as table ``bookings`` in the work folder, and all other
    lines with the rule they break as table ``quarantine``.
    """
    stored(quarantine_ledger_lines(spark, folder), "quarantine")
    return stored(_bookings(spark, folder), "bookings")


def quarantine_ledger_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct export line that is not a booking, with its reason."""
    return bk.quarantined_lines(_lines(spark, folder))


def export_file_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Per export file: counts of rows, lines, bookings, rejects and valid cents."""
    return rep.export_file_validation(_lines(spark, folder))


def _delivered_bookings(spark: SparkSession, folder: str) -> DataFrame:
    """Bookings with their file fields, clustered by booking identity for ``delivered_once``."""
    columns = ("account_id", "export_name", "line_no", "exported_at", "booked", "text", "cents")
    return bk.valid_bookings(_lines(spark, folder), columns, cluster_by=rep.BOOKING_IDENTITY)


def dedupe_overlapping_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Each booking once, from the earliest export file that carried it."""
    kept = rep.delivered_once(_delivered_bookings(spark, folder))
    return kept.select("line_id", "account_id", "export_name", "booked", "text", "cents", "n_copies")


def upsert_ledger_bookings(spark: SparkSession, folder: str) -> DataFrame:
    """Merge all export files into a new bookings table and return what it holds."""
    kept = merge_exports(_lines(spark, folder), fresh_folder(spark, "bookings-table"))
    return kept.select("line_id", "account_id", "booked", "text", "cents", "export_name", "exported_at")


def late_ledger_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Bookings delivered in an export file of a later month."""
    return rep.late_lines(
        _bookings(spark, folder, "account_id", "export_name", "booked", "month", "cents")
    )


def scan_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Date, text and amount fields of every line with at least four fields."""
    return bk.scanned_fields(_lines(spark, folder))


def normalize_cents(spark: SparkSession, folder: str) -> DataFrame:
    """Field 3 of each line read as integer cents the way the report reads it."""
    return bk.line_cents(_lines(spark, folder))


def account_running_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Daily net flow and running balance per account."""
    return rep.account_running_balance(_bookings(spark, folder, "account_id", "booked", "cents"))


def category_month_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Net cents per category and booking month."""
    return rep.category_month_totals(_bookings(spark, folder, "category", "month", "cents"))


def income_expense_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Inflow and outflow per month with their counts."""
    return rep.income_expense_by_month(_bookings(spark, folder, "month", "cents"))


def top_categories_per_month(spark: SparkSession, folder: str) -> DataFrame:
    """The five categories with the largest net outflow in each month."""
    return rep.top_categories_per_month(_bookings(spark, folder, "month", "category", "cents"))


def bookings_outside_account_life(spark: SparkSession, folder: str) -> DataFrame:
    """Bookings dated outside their account's life, or of unknown accounts."""
    return rep.outside_account_life(
        _bookings(spark, folder, "account_id", "booked", "cents"), read_table(spark, folder, "accounts")
    )


def normalized_category_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Category totals ignoring case and surrounding white space."""
    return rep.normalized_category_totals(_lines(spark, folder))


def account_month_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Inflow, outflow and net per account and month with holder and currency."""
    return rep.account_month_summary(
        _bookings(spark, folder, "account_id", "month", "cents"), read_table(spark, folder, "accounts")
    )


def ledger_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Check that month and category reports hold the same money and bookings.

    The three inputs (distinct lines, month report, category report) are
    tagged and stacked, then folded into the single result row by one
    aggregation.
    """
    lines = _lines(spark, folder)
    bookings = bk.valid_bookings(lines, ("month", "category", "cents"))
    zero = F.lit(0).cast("long")
    stacked = (
        lines.select("line_id").distinct().select(F.lit("line").alias("src"), zero.alias("cents"), F.lit(1).cast("long").alias("n"))
        .unionByName(rep.monthly_totals(bookings).select(F.lit("month").alias("src"), F.col("total_cents").alias("cents"), F.col("n_bookings").alias("n")))
        .unionByName(rep.category_totals(bookings).select(F.lit("category").alias("src"), F.col("total_cents").alias("cents"), F.col("n_bookings").alias("n")))
    )

    def part(src: str, col: str) -> F.Column:
        return F.coalesce(F.sum(F.when(F.col("src") == src, F.col(col))), zero).cast("long")

    row = stacked.agg(
        part("line", "n").alias("n_lines"),
        part("month", "n").alias("n_month_bookings"),
        part("category", "n").alias("n_bookings"),
        part("month", "cents").alias("month_total_cents"),
        part("category", "cents").alias("category_total_cents"),
    )
    balanced = (F.col("month_total_cents") == F.col("category_total_cents")) & (
        F.col("n_month_bookings") == F.col("n_bookings")
    )
    return row.select(
        "n_lines",
        "n_bookings",
        (F.col("n_lines") - F.col("n_bookings")).alias("n_rejected"),
        "month_total_cents",
        "category_total_cents",
        balanced.alias("balanced"),
    )


def approx_expense_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of expense size per month.

    ``percentile_approx`` keeps a mergeable quantile summary per month with a
    rank error of at most 1/10,000 of the month's count, and returns sizes
    that occur in the data.
    """
    bookings = _bookings(spark, folder, "month", "cents").where(F.col("cents") < 0)
    size = -F.col("cents")
    q = F.percentile_approx(size, [0.5, 0.9, 0.99], 10_000)
    return bookings.groupBy("month").agg(F.count(F.lit(1)).alias("n_expenses"), q.alias("_q")).select(
        "month",
        "n_expenses",
        F.col("_q")[0].cast("long").alias("p50"),
        F.col("_q")[1].cast("long").alias("p90"),
        F.col("_q")[2].cast("long").alias("p99"),
    )


def approx_distinct_categories_per_account(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated number of distinct booking categories per account (1% relative error)."""
    bookings = _bookings(spark, folder, "account_id", "category")
    return bookings.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("n_bookings"),
        F.approx_count_distinct("category", 0.01).cast("double").alias("est_categories"),
    )


def ledger_report_reference_format(spark: SparkSession, folder: str) -> DataFrame:
    """The plain-text console report, one output line per row.

    Months come first in date order as ``yyyy-MM-dd <total>``, then categories
    as ``<category> <total>`` in order of total. Totals are summed in 32-bit
    integer cents, wrapping on overflow, and shown as the single-precision
    quotient cents / 100 in Java's shortest float notation (``-10423.27``,
    ``2.1474836E7``). Lines that are not bookings are left out, where the
    console job stopped at the first one.
    """
    month_sums, category_sums = rep.report_sums(_bookings(spark, folder, "month", "category", "cents"))
    shown = rep.console_amount(F.col("total_cents"))
    wrapped = category_sums.select(
        F.col("category").alias("key"), "total_cents", rep.wrapped_int32(F.col("total_cents")).alias("_int")
    )
    categories = add_position(wrapped, [F.col("_int").asc(), F.col("key").asc()]).select(
        F.lit("category").alias("section"), "position", "key", "total_cents"
    )
    out = rep.month_section(month_sums).unionByName(categories)
    return out.select(
        "section",
        "position",
        F.concat(F.col("key"), F.lit(" "), shown).alias("line"),
    )
