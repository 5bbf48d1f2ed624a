"""Data quality checks for the rows that cleaning drops and the rows it keeps."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.dates import elapsed_days, parse_format, parse_iso
from tillworks.functions.money import money_sum, round_money
from tillworks.functions.numbers import is_finite, is_positive, normalize_id
from tillworks.operators import cleaning
from tillworks.operators.columns import drop_nulls
from tillworks.operators.joins import lookup
from tillworks.operators.ordering import with_previous
from tillworks.session import checkpoint

KEPT = "kept"

# Number of 64-bit words in the duplicate-detection Bloom filter. Bounds the broadcast size.
_SCREEN_WORDS = 2**20

# Timestamp formats used by branches that cleaning does not parse by default.
OTHER_DATE_FORMATS = {"slashed": "dd/MM/yyyy HH:mm", "dotted": "dd.MM.yyyy HH:mm:ss"}

# Two cleaned lines are duplicates if they match on all of these columns.
_LINE_KEY_COLUMNS = (
    "invoice",
    "stockcode",
    "description",
    "quantity",
    "invoice_date",
    "price",
    "customer_id",
    "country",
)


def _drop_reasons() -> dict[str, Column]:
    """Map each drop reason to a non-null predicate, in the order cleaning applies them."""
    return {
        "no_customer": ~cleaning.has_customer().eqNullSafe(True),
        "cancelled": cleaning.is_cancellation(),
        "bad_quantity": ~is_positive("quantity").eqNullSafe(True),
        "bad_price": ~is_positive("price").eqNullSafe(True),
    }


def _first_drop_reason() -> Column:
    return F.coalesce(
        *(F.when(fails, F.lit(name)) for name, fails in _drop_reasons().items())
    )


def dropped_lines(raw: DataFrame) -> DataFrame:
    """Return the raw lines that cleaning drops, with the first failed check as ``reason``."""
    return raw.withColumn("reason", _first_drop_reason()).filter(
        F.col("reason").isNotNull()
    )


def cleaning_audit(raw: DataFrame) -> DataFrame:
    """Return one summary row per drop reason and one for kept lines, including zero counts.

    ``lines``, ``invoices`` and ``amount`` are attributed to a line's first failed check, so
    ``lines`` sums to the input row count. ``failing_lines`` counts every line that fails the check,
    even if it also failed an earlier one.
    """
    reasons = _drop_reasons()
    amount = F.col("quantity") * F.col("price")
    per_invoice = raw.groupBy(
        F.coalesce(_first_drop_reason(), F.lit(KEPT)).alias("outcome"), "invoice"
    ).agg(
        F.count("*").alias("lines"),
        money_sum(F.when(is_finite(amount), amount)).alias("amount"),
        *(F.count_if(fails).alias(name) for name, fails in reasons.items()),
    )

    def summarize(outcome: str) -> Column:
        is_outcome = F.col("outcome") == outcome
        failures = (
            F.zeroifnull(F.sum(outcome))
            if outcome in reasons
            else F.lit(0).cast("bigint")
        )
        return F.struct(
            F.lit(outcome).alias("outcome"),
            F.zeroifnull(F.sum(F.when(is_outcome, F.col("lines")))).alias("lines"),
            F.count(F.when(is_outcome, F.col("invoice"))).alias("invoices"),
            round_money(money_sum(F.when(is_outcome, F.col("amount")))).alias("amount"),
            failures.alias("failing_lines"),
        )

    outcomes = per_invoice.agg(
        F.array(*map(summarize, [*reasons, KEPT])).alias("outcomes")
    )
    return outcomes.select(F.inline("outcomes"))


def profile_date_formats(
    raw: DataFrame, formats: Mapping[str, str] = OTHER_DATE_FORMATS
) -> DataFrame:
    """Return the format, parsed timestamp, age and line count of each distinct ``invoicedate``.

    ``form`` is ``iso``, a key of ``formats`` or ``unreadable``. Age is the number of whole days
    before the latest parsed timestamp.
    """
    parsed = {"iso": parse_iso("invoicedate")}
    parsed.update(
        {
            name: parse_format("invoicedate", pattern)
            for name, pattern in formats.items()
        }
    )
    format_matches = [
        F.when(ts.isNotNull(), F.lit(name)) for name, ts in parsed.items()
    ]
    distinct_dates = checkpoint(
        raw.filter(F.col("invoicedate").isNotNull())
        .groupBy("invoicedate")
        .agg(F.count("*").alias("lines"))
        .withColumn("form", F.coalesce(*format_matches, F.lit("unreadable")))
        .withColumn("invoice_date", F.coalesce(*parsed.values()))
    )
    latest = distinct_dates.agg(F.max("invoice_date")).scalar()
    age = elapsed_days("invoice_date", latest).alias("age_days")
    return distinct_dates.select("invoicedate", "form", "invoice_date", age, "lines")


def duplicate_lines(lines: DataFrame) -> DataFrame:
    """Find duplicate cleaned lines and the excess revenue they add.

    ``loads`` counts distinct load timestamps: 1 means duplicate data entry, more means a reload.
    Repeated hashes go into a bounded-size Bloom filter, and only the lines that pass it are
    shuffled and compared on all key columns. That comparison removes false positives.
    """
    hashed = lines.select(
        *_LINE_KEY_COLUMNS, "loaded_at", F.xxhash64(*_LINE_KEY_COLUMNS).alias("hash")
    )
    duplicate_hashes = hashed.groupBy("hash").count().filter(F.col("count") > 1)
    word_index = F.pmod("hash", F.lit(_SCREEN_WORDS)).alias("word")
    mask = F.expr("1L << int(hash >>> 58) | 1L << int(hash >>> 52 & 63)")
    bloom_filter = duplicate_hashes.groupBy(word_index).agg(
        F.bit_or(mask).alias("bits")
    )
    surplus_revenue = F.col("quantity") * F.col("price") * (F.col("copies") - 1)
    return (
        hashed.select("*", word_index)
        .join(F.broadcast(bloom_filter), "word")
        .filter(F.col("bits").bitwiseAND(mask) == mask)
        .groupBy(*_LINE_KEY_COLUMNS)
        .agg(F.count("*").alias("copies"), F.count_distinct("loaded_at").alias("loads"))
        .filter(F.col("copies") > 1)
        .withColumn("surplus_revenue", surplus_revenue)
    )


def duplicate_deliveries(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Find workbooks that deliver duplicate sale lines, with the duplicates' count and revenue.

    ``lines`` holds raw workbook lines, and ``files`` has each ``file_name`` and ``content``. Where
    yearly sheets overlap, a line's true count is its highest count in any one sheet. Among
    byte-identical files, the first by name is the original. The others reference it in ``copy_of``,
    and all of their lines count as duplicates.
    """
    digests = checkpoint(
        files.select("file_name", F.sha2("content", 256).alias("digest"))
    )
    originals = digests.groupBy("digest").agg(F.min("file_name").alias("copy_of"))
    file_copies = lookup(digests, originals, "digest").filter(
        F.col("file_name") != F.col("copy_of")
    )
    surplus_lines = F.col("copies") - F.when(
        F.col("copy_of").isNull(), F.col("real")
    ).otherwise(0)
    return (
        cleaning.clean(lines)
        .groupBy("file_name", *_LINE_KEY_COLUMNS, "total_revenue", "sheet")
        .count()
        .groupBy("file_name", *_LINE_KEY_COLUMNS, "total_revenue")
        .agg(F.sum("count").alias("copies"), F.max("count").alias("real"))
        .transform(lookup, file_copies, "file_name", "left")
        .groupBy("file_name", "copy_of")
        .agg(
            F.sum("copies").alias("sale_lines"),
            F.sum(surplus_lines).alias("surplus_lines"),
            money_sum(surplus_lines * F.col("total_revenue")).alias("surplus_revenue"),
        )
        .filter(F.col("surplus_lines") > 0)
    )


def description_conflicts(lines: DataFrame) -> DataFrame:
    """Find stock codes with more than one description.

    ``report_label`` is the description shown in product reports and ``usual_label`` is the most
    frequent one. ``spacing_only`` flags descriptions that differ only in surrounding spaces.
    """
    grouped = drop_nulls(lines, "stockcode", "description").groupBy(
        "stockcode", "description"
    )
    trimmed = F.trim("description")
    return (
        grouped.agg(F.count("*").alias("lines"))
        .groupBy("stockcode")
        .agg(
            F.count("*").alias("descriptions"),
            F.max("description").alias("report_label"),
            F.min(F.struct(-F.col("lines"), "description"))["description"].alias(
                "usual_label"
            ),
            (F.sum("lines") - F.max("lines")).alias("other_lines"),
            (F.min(trimmed) == F.max(trimmed)).alias("spacing_only"),
        )
        .filter(F.col("descriptions") > 1)
    )


def match_cancellations(raw: DataFrame) -> DataFrame:
    """As-of join each cancellation to the customer's latest purchase of the same product.

    Returns one row per cancellation invoice, customer and stock code, with null sale columns if
    nothing matches. Sales and cancellations are unioned into one timeline to avoid a many-to-many
    join.
    """
    join_keys = ["customer_id", "stockcode"]

    def prepare_events(lines: DataFrame) -> DataFrame:
        keyed = drop_nulls(cleaning.with_account_number(lines), "invoice", "stockcode")
        return cleaning.drop_undated(keyed).withColumnRenamed("invoice_date", "time")

    cancellations = checkpoint(
        cleaning.conform_lines(raw)
        .filter(cleaning.is_cancellation() & (F.col("quantity") < 0))
        .transform(cleaning.with_parsed_date)
        .transform(prepare_events)
        .groupBy("invoice", *join_keys)
        .agg(F.min("time").alias("time"), (-F.sum("quantity")).alias("cancelled_units"))
    )
    sales = prepare_events(cleaning.clean(raw)).select(*join_keys, "invoice", "time")
    candidates = lookup(
        sales, cancellations.select(*join_keys).distinct(), join_keys, "left_semi"
    )
    timeline = cancellations.unionByName(
        candidates.distinct().select(
            *join_keys, "time", F.struct("invoice", "time").alias("sale")
        ),
        allowMissingColumns=True,
    )
    # Sale rows have a null invoice, so they sort before cancellations with the same timestamp.
    matched = with_previous(
        timeline, "sale", join_keys, ["time", "invoice", "sale"], "undone"
    )
    return matched.filter(F.col("invoice").isNotNull()).select(
        "invoice",
        normalize_id("customer_id").alias("customer_id"),
        "stockcode",
        F.col("time").alias("cancelled_at"),
        "cancelled_units",
        F.col("undone.invoice").alias("sale_invoice"),
        F.col("undone.time").alias("sold_at"),
        elapsed_days("undone.time", "time").alias("days_kept"),
    )


def product_returns(raw: DataFrame) -> DataFrame:
    """Aggregate sales, cancellations and ``net_revenue`` per stock code.

    Product reports ignore cancellations, so one large cancelled order can rank first in them. Both
    sales and cancellations include only known customers and positive prices. ``return_rate`` is
    cancelled units divided by sold units, or null for a stock code with no sales.
    """
    units = F.col("quantity")
    is_sale = ~cleaning.is_cancellation() & (units > 0)
    is_return = cleaning.is_cancellation() & (units < 0)
    sold = F.greatest(units, F.lit(0))
    cancelled = F.greatest(-units, F.lit(0))
    return (
        cleaning.keep_positive(cleaning.drop_anonymous(raw), ["price"])
        .filter(is_sale | is_return)
        .groupBy("stockcode")
        .agg(
            F.sum(sold).alias("sold_units"),
            F.sum(cancelled).alias("cancelled_units"),
            round_money(money_sum(sold * F.col("price"))).alias("revenue"),
            round_money(money_sum(units * F.col("price"))).alias("net_revenue"),
        )
        .withColumn("return_rate", F.try_divide("cancelled_units", "sold_units"))
    )
