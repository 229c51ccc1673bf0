"""Reports over typed bookings: totals per month, category, account and file.

Every total is an exact 64-bit sum of signed cents, income included; months
and categories without bookings are absent. All aggregations are plain
``groupBy`` jobs, so Spark combines partial sums before the shuffle and a hot
account or merchant only ever sends one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kontoflow.functions.ledger_fields import first_word, merchant_word, month_start, normalized_word
from kontoflow.operators.bookings import parse_lines
from kontoflow.operators.ranking import add_position, top_k_per_group


def _totals(bookings: DataFrame, *keys: str) -> DataFrame:
    return bookings.groupBy(*keys).agg(
        F.sum("cents").cast("long").alias("total_cents"),
        F.count(F.lit(1)).alias("n_bookings"),
    )


def monthly_totals(bookings: DataFrame) -> DataFrame:
    """Net signed cents and booking count per booking month (its first day)."""
    return _totals(bookings, "month").select("month", "total_cents", "n_bookings")


def category_totals(bookings: DataFrame) -> DataFrame:
    """Net cents per category, ``position`` 1.. from the largest outflow, ties by name."""
    totals = _totals(bookings, "category")
    ranked = add_position(totals, [F.col("total_cents").asc(), F.col("category").asc()])
    return ranked.select("category", "total_cents", "n_bookings", "position")


def to_currency_units(cents: str = "total_cents") -> F.Column:
    """Cents rescaled to currency units as an exact DECIMAL(20,2)."""
    return (F.col(cents).cast("decimal(20,0)") / F.lit(100)).cast("decimal(20,2)")


def wrapped_int32(cents: F.Column) -> F.Column:
    """A 64-bit sum as a 32-bit integer sum would have wrapped it."""
    wrapped = F.pmod(cents, F.lit(1 << 32))
    return F.when(wrapped >= F.lit(1 << 31), wrapped - F.lit(1 << 32)).otherwise(wrapped)


def console_amount(cents: F.Column) -> F.Column:
    """Wrapped cents shown as the single-precision quotient cents / 100.

    The text is Java's float notation: '-10423.27', '-9300.7', '2.1474836E7'.
    Division is done in double precision and rounded once to single, which
    for single-precision operands equals single-precision division.
    """
    return (wrapped_int32(cents).cast("float") / F.lit(100.0)).cast("float").cast("string")


def report_sums(bookings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(month_sums, category_sums)``: net cents per month and per category.

    One pass over the bookings gives the month-by-category cells; both sums
    are then taken from that small table.
    """
    cells = _totals(bookings, "month", "category").checkpoint(eager=True)
    month_sums = cells.groupBy("month").agg(F.sum("total_cents").cast("long").alias("total_cents"))
    category_sums = cells.groupBy("category").agg(F.sum("total_cents").cast("long").alias("total_cents"))
    return month_sums, category_sums


def month_section(month_sums: DataFrame) -> DataFrame:
    """The report's month rows, numbered in date order.

    Months are bounded by the calendar (a four-digit year gives at most
    120,000 of them), so one ordered window numbers them; categories grow
    with the data and are numbered by range partitions instead.
    """
    in_order = Window.orderBy(F.col("month").asc())
    return month_sums.select(
        F.lit("month").alias("section"),
        F.row_number().over(in_order).cast("int").alias("position"),
        F.date_format("month", "yyyy-MM-dd").alias("key"),
        "total_cents",
    )


def ledger_report(bookings: DataFrame) -> DataFrame:
    """Months in date order, then categories in order of total, as one table.

    Columns: section ('month' or 'category'), position within the section, key
    (the month's first day as yyyy-MM-dd, or the category), total_cents and
    total in currency units.
    """
    month_sums, category_sums = report_sums(bookings)
    categories = add_position(
        category_sums, [F.col("total_cents").asc(), F.col("category").asc()]
    ).select(F.lit("category").alias("section"), "position", F.col("category").alias("key"), "total_cents")
    return month_section(month_sums).unionByName(categories).withColumn("total", to_currency_units())


def category_month_totals(bookings: DataFrame) -> DataFrame:
    """Net cents per category and month; absent pairs are not filled."""
    return _totals(bookings, "category", "month").select(
        "category", "month", "total_cents", "n_bookings"
    )


def income_expense_by_month(bookings: DataFrame) -> DataFrame:
    """Inflow and outflow per month, kept apart, with their counts."""
    cents = F.col("cents")
    return bookings.groupBy("month").agg(
        F.coalesce(F.sum(F.when(cents > 0, cents)), F.lit(0)).cast("long").alias("income_cents"),
        F.coalesce(F.sum(F.when(cents < 0, cents)), F.lit(0)).cast("long").alias("expense_cents"),
        F.count_if(cents > 0).alias("n_income"),
        F.count_if(cents < 0).alias("n_expense"),
        F.count_if(cents == 0).alias("n_zero"),
    )


def top_categories_per_month(bookings: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` categories with the largest net outflow in each month."""
    totals = _totals(bookings, "month", "category")
    top = top_k_per_group(
        totals, ["month"], [F.col("total_cents").asc(), F.col("category").asc()], k
    )
    return top.select("month", "rank", "category", "total_cents")


def normalized_category_totals(lines: DataFrame) -> DataFrame:
    """Category totals with case and surrounding white space ignored."""
    parsed = (
        parse_lines(lines)
        .where(F.col("is_booking"))
        .select("line_id", normalized_word(F.col("text")).alias("category"), "cents")
        .distinct()
    )
    return _totals(parsed, "category").select("category", "total_cents", "n_bookings")


def account_running_balance(bookings: DataFrame) -> DataFrame:
    """Daily net flow per account and its running balance from zero.

    The running sum is a window per account over its daily rows, which are
    bounded by the calendar, not by the number of bookings.
    """
    daily = _totals(bookings, "account_id", "booked").withColumnRenamed("total_cents", "day_cents")
    upto = (
        Window.partitionBy("account_id")
        .orderBy("booked")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return daily.select(
        "account_id",
        "booked",
        "day_cents",
        "n_bookings",
        F.sum("day_cents").over(upto).cast("long").alias("balance_cents"),
    )


def file_month(export_name: F.Column) -> F.Column:
    """First day of the yyyymm that ends an export file name before '.csv'."""
    yyyymm = F.regexp_extract(export_name, r"([0-9]{6})\.csv\z", 1)
    return F.when(yyyymm != "", F.try_to_date(F.concat(yyyymm, F.lit("01")), "yyyyMMdd"))


def late_lines(bookings: DataFrame) -> DataFrame:
    """Bookings delivered in the export file of a later month than their own."""
    with_file = bookings.withColumn("file_month", file_month(F.col("export_name")))
    months_late = F.months_between("file_month", "month").cast("int")
    return with_file.where(F.col("month") < F.col("file_month")).select(
        "line_id",
        "account_id",
        "export_name",
        "booked",
        "file_month",
        months_late.alias("months_late"),
        "cents",
    )


def outside_account_life(bookings: DataFrame, accounts: DataFrame) -> DataFrame:
    """Bookings before the account opened, after it closed, or of an unknown account."""
    acc = accounts.select("account_id", "opened_on", "closed_on", F.lit(True).alias("_known"))
    joined = bookings.join(acc, "account_id", "left")
    issue = (
        F.when(F.col("_known").isNull(), F.lit("unknown_account"))
        .when(F.col("booked") < F.col("opened_on"), F.lit("before_open"))
        .when(F.col("closed_on").isNotNull() & (F.col("booked") > F.col("closed_on")), F.lit("after_close"))
    )
    return joined.withColumn("issue", issue).where(F.col("issue").isNotNull()).select(
        "line_id", "account_id", "booked", "cents", "issue"
    )


def account_month_summary(bookings: DataFrame, accounts: DataFrame) -> DataFrame:
    """Inflow, outflow and net per account and month, with holder and currency.

    Bookings are aggregated first and only the per-account-month rows meet the
    accounts table, so the join is as small as the result.
    """
    cents = F.col("cents")
    per_month = bookings.groupBy("account_id", "month").agg(
        F.coalesce(F.sum(F.when(cents > 0, cents)), F.lit(0)).cast("long").alias("income_cents"),
        F.coalesce(F.sum(F.when(cents < 0, cents)), F.lit(0)).cast("long").alias("expense_cents"),
        F.sum(cents).cast("long").alias("net_cents"),
        F.count(F.lit(1)).alias("n_bookings"),
    )
    acc = accounts.select(
        "account_id", "holder", F.upper(F.trim(F.col("currency"))).alias("currency")
    )
    return per_month.join(acc, "account_id", "left").select(
        "account_id",
        "month",
        "holder",
        "currency",
        "income_cents",
        "expense_cents",
        "net_cents",
        "n_bookings",
    )


def export_file_validation(lines: DataFrame) -> DataFrame:
    """Per export file: rows, distinct lines, bookings, rejects and valid cents.

    Lines are first reduced per (file, line id), which spreads even the largest
    file over many tasks, then summed per file from those partial rows.
    """
    parsed = parse_lines(lines).select(
        "export_name", "account_id", "line_id", "is_booking", "cents", "booked"
    )
    per_line = parsed.groupBy("export_name", "line_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.first("account_id").alias("account_id"),
        F.first("is_booking").alias("is_booking"),
        F.first("cents").alias("cents"),
        F.first("booked").alias("booked"),
    )
    booking = F.col("is_booking")
    return per_line.groupBy("export_name").agg(
        F.first("account_id").alias("account_id"),
        F.sum("copies").cast("long").alias("n_rows"),
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(booking).alias("n_bookings"),
        F.count_if(~booking).alias("n_rejected"),
        (F.sum("copies") - F.count(F.lit(1))).cast("long").alias("n_duplicate_rows"),
        F.coalesce(F.sum(F.when(booking, F.col("cents"))), F.lit(0)).cast("long").alias("total_cents"),
        F.min(F.when(booking, F.col("booked"))).alias("first_booked"),
        F.max(F.when(booking, F.col("booked"))).alias("last_booked"),
    ).select(
        "export_name",
        "account_id",
        "n_rows",
        "n_lines",
        "n_bookings",
        "n_rejected",
        "n_duplicate_rows",
        "total_cents",
        "first_booked",
        "last_booked",
    )


#: Columns that identify a booking across export files.
BOOKING_IDENTITY = ("account_id", "booked", "text", "cents")


def delivered_once(bookings: DataFrame) -> DataFrame:
    """Each booking once, however many export files carried it.

    A booking's identity is its account, date, exact text and cents plus its
    occurrence number among equal identities of one file (by line number), so
    two equal bookings in one file stay two bookings. Of the copies, the one
    from the earliest file (by export time, then name) is kept, with
    ``n_copies`` the number of files carrying it. Input hash-partitioned by
    ``BOOKING_IDENTITY`` is numbered and grouped without another shuffle.
    """
    in_file = Window.partitionBy("export_name", *BOOKING_IDENTITY).orderBy("line_no", "line_id")
    numbered = bookings.withColumn("_k", F.row_number().over(in_file))
    first = F.min_by(
        F.struct("line_id", "export_name", "exported_at"),
        F.struct("exported_at", "export_name", "line_no", "line_id"),
    )
    grouped = numbered.groupBy(*BOOKING_IDENTITY, "_k").agg(
        first.alias("_first"), F.count(F.lit(1)).cast("int").alias("n_copies")
    )
    return grouped.select(
        F.col("_first.line_id").alias("line_id"),
        "account_id",
        F.col("_first.export_name").alias("export_name"),
        F.col("_first.exported_at").alias("exported_at"),
        "booked",
        "text",
        "cents",
        F.col("_k").alias("occurrence"),
        "n_copies",
    )


def missing_exports(lines: DataFrame) -> DataFrame:
    """Gaps of months, between an account's first and last export file, that no file covers.

    Files are reduced to one row per account and month before the window, so
    an account's partition is bounded by the calendar.
    """
    year_month = F.regexp_extract("export_name", r"_([0-9]{4}(0[1-9]|1[0-2]))\.csv\z", 1)
    covered = lines.select(
        "account_id", F.try_to_date(F.concat(F.nullif(year_month, F.lit("")), F.lit("01")), "yyyyMMdd").alias("month")
    ).where(F.col("month").isNotNull()).distinct()
    following = F.lead("month").over(Window.partitionBy("account_id").orderBy("month"))
    n_months = (F.months_between("_next", "month") - 1).cast("int")
    return covered.withColumn("_next", following).where(n_months > 0).select(
        "account_id",
        F.add_months("month", 1).alias("first_missing"),
        F.add_months("_next", -1).alias("last_missing"),
        n_months.alias("n_months"),
    )


def _month_number(month: F.Column) -> F.Column:
    return F.year(month) * 12 + F.month(month)


def recurring_payments(bookings: DataFrame, min_months: int = 3) -> DataFrame:
    """Runs of at least ``min_months`` months in which an account paid a merchant the same amount."""
    payment = ("account_id", "merchant", "cents")
    monthly = bookings.where(F.col("cents") < 0).groupBy(
        "account_id", normalized_word(F.col("text")).alias("merchant"), "cents", month_start(F.col("booked")).alias("month")
    ).agg(F.count(F.lit(1)).alias("n"))
    # Most payments are made in too few months for any run, so they are not grouped further.
    months = F.count(F.lit(1)).over(Window.partitionBy(*payment))
    monthly = monthly.withColumn("_months", months).where(F.col("_months") >= min_months).drop("_months")
    # Months of one unbroken run differ from their row number by the same amount.
    run = _month_number(F.col("month")) - F.row_number().over(Window.partitionBy(*payment).orderBy("month"))
    series = monthly.withColumn("_run", run).groupBy(*payment, "_run").agg(
        F.min("month").alias("first_month"),
        F.max("month").alias("last_month"),
        F.count(F.lit(1)).cast("int").alias("n_months"),
        F.sum("n").cast("long").alias("n_bookings"),
    )
    return series.where(F.col("n_months") >= min_months).drop("_run")


def category_month_budget(bookings: DataFrame) -> DataFrame:
    """Monthly outflow per account and category against its median of the twelve months before.

    Months without outflow are no part of the median. A month is unusual when
    it exceeds twice the median, and NULL when there is nothing to compare with.
    """
    monthly = bookings.where(F.col("cents") < 0).groupBy(
        "account_id", normalized_word(F.col("text")).alias("category"), month_start(F.col("booked")).alias("month")
    ).agg((-F.sum("cents")).cast("long").alias("outflow_cents"))
    year_before = (
        Window.partitionBy("account_id", "category").orderBy(_month_number(F.col("month"))).rangeBetween(-12, -1)
    )
    known = monthly.withColumn("_h", F.sort_array(F.collect_list("outflow_cents").over(year_before)))
    n = F.size("_h")
    middle = (F.get("_h", F.floor((n - 1) / 2).cast("int")) + F.get("_h", F.floor(n / 2).cast("int"))) / 2
    return known.withColumn("median_cents", F.when(n > 0, middle)).select(
        "account_id",
        "category",
        "month",
        "outflow_cents",
        n.alias("n_history"),
        "median_cents",
        (F.col("outflow_cents") > 2 * F.col("median_cents")).alias("unusual"),
    )


def merchant_aliases(bookings: DataFrame) -> DataFrame:
    """Categories that spell one merchant differently, with totals and the most used spelling.

    The windows see one row per spelling, never the bookings themselves.
    """
    spellings = bookings.groupBy(
        merchant_word(F.col("text")).alias("merchant"), first_word(F.col("text")).alias("category")
    ).agg(F.count(F.lit(1)).alias("n_bookings"), F.sum("cents").cast("long").alias("total_cents"))
    merchant = Window.partitionBy("merchant")
    by_use = merchant.orderBy(F.col("n_bookings").desc(), F.col("category").asc())
    return spellings.select(
        "*",
        F.sum("n_bookings").over(merchant).alias("merchant_bookings"),
        F.sum("total_cents").over(merchant).alias("merchant_total_cents"),
        F.first("category").over(by_use).alias("suggested"),
        F.count(F.lit(1)).over(merchant).alias("_spellings"),
    ).where(F.col("_spellings") > 1).drop("_spellings")


def ledger_cube(bookings: DataFrame, accounts: DataFrame) -> DataFrame:
    """Net cents and count per account holder, category and month, with every subtotal.

    A column that a subtotal leaves out is NULL and its ``all_`` flag true, so
    the bookings without a holder are told apart from all holders together.
    Bookings are summed per account before the subtotals multiply them.
    """
    sums = bookings.groupBy("account_id", "category", "month").agg(F.sum("cents").alias("cents"), F.count(F.lit(1)).alias("n"))
    held = sums.join(accounts.select("account_id", "holder"), "account_id", "left")
    flags = [(F.grouping(c) == 1).alias(f"all_{name}") for c, name in (("holder", "holders"), ("category", "categories"), ("month", "months"))]
    return held.cube("holder", "category", "month").agg(
        *flags, F.sum("cents").alias("total_cents"), F.sum("n").alias("n_bookings")
    )
