"""KPIs and panels for the monitoring dashboard. All rows are counted, including duplicates.

Each function accepts orders with any schema: timestamps fall back to their string columns, and missing
columns are treated as null, except that revenue is reported as unavailable if ``amount`` is missing.
"""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lateflow.functions.latency import fractional_latency, latency_micros
from lateflow.functions.measures import ratio_or_zero, sum_or_zero
from lateflow.functions.times import MINUTE, to_micros, utc_date
from lateflow.operators.layout import conform_to_schema, filter_not_null
from lateflow.schema import TIME_TEXT_OF, WATERMARK_DELAY

HISTOGRAM_BINS = 30
RECENT_ROWS = 20
CURRENCY_SIGN = "\N{INDIAN RUPEE SIGN}"

_LISTED_COLUMNS = ("order_id", "customer_id", "product", "amount", "city", "status")
# Sums of amounts below this limit fit in a 38-digit decimal for up to 10^14 orders.
_EXACT_AMOUNT_LIMIT = 1e22


@dataclass(frozen=True)
class _LatencyScale:
    """Equal-width bins from ``low`` to ``high`` microseconds, using integer arithmetic to keep bin edges exact."""

    low: int
    high: int
    bins: int

    @classmethod
    def spanning(cls, low: int | None, high: int | None, bins: int) -> "_LatencyScale":
        if low is None:
            return cls(0, 0, 0)
        return cls(low, high, bins if low < high else 1)

    def bin_of(self, latency: Column) -> Column:
        span = max(self.high - self.low, 1)
        bin_no = F.call_function(
            "div", (self._whole(latency) - self.low) * self.bins, F.lit(span)
        )
        return F.when(latency.isNotNull(), F.least(bin_no, F.lit(self.bins - 1)))

    def start_minutes(self, bin_no: Column) -> Column:
        return self._start_times_bins(bin_no).cast("double") / (
            self.bins * to_micros(MINUTE)
        )

    def starts_at_or_after(self, bin_no: Column, latency: int) -> Column:
        return self._start_times_bins(bin_no) >= latency * self.bins

    def _start_times_bins(self, bin_no: Column) -> Column:
        return self._whole(F.lit(self.low)) * self.bins + self._whole(bin_no) * (
            self.high - self.low
        )

    def _whole(self, value: Column) -> Column:
        # The products only overflow 64 bits for latencies of thousands of years.
        fits_long = (self.high - self.low + abs(self.low)) * self.bins < 2**62
        return value.cast("long" if fits_long else "decimal(30,0)")


def kpi_measures() -> list[Column]:
    """Return aggregate expressions for the unrounded KPIs."""
    total_count = F.count("*")
    late_count = F.count_if("is_late")
    return [
        total_count.alias("total_orders"),
        late_count.alias("late_count"),
        ratio_or_zero(100 * late_count, total_count).alias("late_pct"),
        (F.avg(latency_micros()) / to_micros(MINUTE)).alias("avg_latency_min"),
        sum_or_zero("amount").alias("total_revenue"),
    ]


def compute_kpis(orders: DataFrame, *extra_measures: Column) -> DataFrame:
    """Return one row with the order count, late count and percentage, mean latency in minutes, and revenue.

    Percentage and latency are rounded to one decimal place using half-even rounding.
    """
    kpis = conform_to_schema(orders).agg(*kpi_measures(), *extra_measures)
    return kpis.withColumns(
        {name: F.bround(name, 1) for name in ("late_pct", "avg_latency_min")}
    )


def revenue_text(columns: Collection[str]) -> Column:
    """Return an aggregate expression for formatted total revenue, or ``N/A`` if ``amount`` is not in ``columns``.

    Amounts are summed as decimals for an exact result. Amounts that could overflow the decimal sum are still
    included, but reduce the total to double precision.
    """
    if "amount" not in columns:
        return F.lit("N/A").alias("revenue_text")
    fits_decimal = F.abs("amount") < _EXACT_AMOUNT_LIMIT
    exact_sum = sum_or_zero(
        F.when(fits_decimal, F.bround("amount", 2).try_cast("decimal(38,2)"))
    )
    overflow = sum_or_zero(F.when(~fits_decimal, F.col("amount")))
    text = F.when(overflow == 0, F.format_number(F.bround(exact_sum, 0), 0)).otherwise(
        F.format_number(overflow + exact_sum, 0)
    )
    return F.concat(F.lit(CURRENCY_SIGN), text).alias("revenue_text")


def headline_texts(orders: DataFrame) -> DataFrame:
    """Return the KPIs formatted for display."""

    def format_one_decimal(name: str) -> Column:
        return F.col(name).cast("decimal(18,1)").cast("string")

    return compute_kpis(orders, revenue_text(orders.columns)).select(
        F.format_number("total_orders", 0).alias("total_orders_text"),
        F.format_number("late_count", 0).alias("late_count_text"),
        F.concat(format_one_decimal("late_pct"), F.lit("%")).alias("late_pct_text"),
        format_one_decimal("avg_latency_min").alias("avg_latency_text"),
        "revenue_text",
    )


def get_available_panels(columns: Collection[str]) -> list[str]:
    """Return the panels, other than the KPIs, that can be built from the given columns."""
    has_timestamp = {
        ts_col: ts_col in columns or text_col in columns
        for ts_col, text_col in TIME_TEXT_OF.items()
    }
    availability = {
        "city": "city" in columns,
        "flag": "is_late" in columns,
        "latency": all(has_timestamp.values()),
        "recent": has_timestamp["event_ts"],
    }
    return [panel for panel, is_available in availability.items() if is_available]


def get_recent_order_columns(columns: Collection[str]) -> list[str]:
    """Return the columns to display in the recent orders panel, given the source columns."""
    derived_columns = {"recent": "event_ts", "latency": "latency_min"}
    available_columns = {
        *columns,
        *(derived_columns.get(panel) for panel in get_available_panels(columns)),
    }
    return [
        name
        for name in (*_LISTED_COLUMNS, "event_ts", "latency_min", "is_late")
        if name in available_columns
    ]


def build_overview(orders: DataFrame) -> DataFrame:
    """Return the KPIs, the latest event time, and the panels supported by the table's schema."""
    panels = F.lit(",".join(get_available_panels(orders.columns)))
    return compute_kpis(orders, F.max("event_ts").alias("newest_event_ts")).withColumn(
        "panels", panels
    )


def city_counts(orders: DataFrame) -> DataFrame:
    """Count orders per non-null city."""
    return (
        filter_not_null(conform_to_schema(orders), "city")
        .groupBy("city")
        .agg(F.count("*").alias("order_count"))
    )


def compute_daily_city_metrics(orders: DataFrame) -> DataFrame:
    """Compute order and late counts, revenue and mean latency per event date and city, including null keys."""
    return (
        conform_to_schema(orders)
        .groupBy(utc_date("event_ts").alias("event_date"), "city")
        .agg(
            F.count("*").alias("order_count"),
            F.count_if("is_late").alias("late_count"),
            F.sum("amount").alias("revenue"),
            F.avg(fractional_latency()).alias("avg_latency_min"),
        )
    )


def compute_channel_city_metrics(orders: DataFrame) -> DataFrame:
    """Compute order, late and customer counts, revenue and mean latency per sales channel and city, including null keys."""
    channel = F.col("channel") if "channel" in orders.columns else F.lit(None)
    return (
        conform_to_schema(orders)
        .groupBy(channel.cast("string").alias("channel"), "city")
        .agg(
            F.count("*").alias("order_count"),
            F.count_if("is_late").alias("late_count"),
            F.count_distinct("customer_id").alias("customer_count"),
            sum_or_zero("amount").alias("total_revenue"),
            F.count(latency_micros()).alias("timed_rows"),
            F.avg(fractional_latency()).alias("avg_latency_min"),
        )
    )


def flag_split(orders: DataFrame) -> DataFrame:
    """Return the count and share of ``Late`` and ``Normal`` orders, excluding rows where ``is_late`` is null."""
    late_count = F.col("Late")
    normal_count = F.col("Normal")
    return (
        conform_to_schema(orders)
        .agg(
            F.count_if("is_late").alias("Late"),
            F.count_if(~F.col("is_late")).alias("Normal"),
        )
        .unpivot(
            (late_count + normal_count).alias("flagged"),
            [late_count, normal_count],
            "order_type",
            "order_count",
        )
        .filter(F.col("order_count") > 0)
        .select(
            "order_type",
            "order_count",
            (F.col("order_count") / F.col("flagged")).alias("share"),
        )
    )


def latency_bins(orders: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Build an equal-width histogram from the minimum to the maximum latency, including empty bins.

    The maximum latency falls into the last bin. If all latencies are equal there is one bin.
    ``past_watermark`` marks the bins that start at or after the watermark delay.
    """
    timestamped = filter_not_null(conform_to_schema(orders), "event_ts", "ingest_ts")
    scale = _LatencyScale.spanning(*timestamped.agg(*_latency_range()).first(), bins)
    binned_orders = timestamped.select(
        scale.bin_of(latency_micros()).alias("bin_no"), F.lit(1).alias("orders")
    )
    empty_bins = orders.sparkSession.range(scale.bins, numPartitions=1).select(
        "id", F.lit(0)
    )
    bin_no = F.col("bin_no")
    return (
        binned_orders.union(empty_bins)
        .groupBy("bin_no")
        .agg(F.sum("orders").alias("order_count"))
        .select(
            bin_no.cast("int"),
            scale.start_minutes(bin_no).alias("bin_start_min"),
            scale.start_minutes(bin_no + 1).alias("bin_end_min"),
            "order_count",
            scale.starts_at_or_after(bin_no, to_micros(WATERMARK_DELAY)).alias(
                "past_watermark"
            ),
        )
    )


def most_recent(orders: DataFrame, count: int = RECENT_ROWS) -> DataFrame:
    """Return the latest ``count`` orders, ranked by ``row_no``.

    The output columns come from :func:`get_recent_order_columns` and also break ties.
    A first scan reads only event times to find the cutoff. The other columns are then read with
    that cutoff as a filter, which skips nearly all data if the table is stored in time order.
    """
    event_times = filter_not_null(conform_to_schema(orders), "event_ts").select(
        F.unix_micros("event_ts").alias("at")
    )
    latest = event_times.orderBy(F.desc("at")).take(count)
    return _get_most_recent_since(
        orders, count, latest[-1].at if latest and len(latest) == count else None
    )


def build_all_panels(orders: DataFrame) -> DataFrame:
    """Return the KPIs and all panels as ``(panel, label, figure)`` rows.

    One scan computes the KPIs, the latency range and the event-time cutoff for recent orders.
    A second computes all three charts. Recent orders are then read with the cutoff as a filter.
    Revenue is null if the ``amount`` column is missing.
    """
    columns = orders.columns
    orders = conform_to_schema(orders)
    summary = compute_kpis(
        orders,
        *_latency_range(),
        _recent_cutoff_micros(RECENT_ROWS).alias("recent_since"),
    )
    metrics = (
        summary.withColumnRenamed("avg_latency_min", "avg_latency").first().asDict()
    )
    metrics |= {} if "amount" in columns else {"total_revenue": None}
    cutoff_micros = metrics.pop("recent_since")
    scale = _LatencyScale.spanning(
        metrics.pop("least_latency"), metrics.pop("greatest_latency"), HISTOGRAM_BINS
    )
    kpis = (
        orders.sparkSession.range(1, numPartitions=1)
        .select(
            *(
                F.lit(value).cast("double").alias(label)
                for label, value in metrics.items()
            )
        )
        .unpivot([], None, "label", "figure")
        .select(F.lit("kpi").alias("panel"), "label", "figure")
    )

    flag = F.when(F.col("is_late"), "Late").when(~F.col("is_late"), "Normal")
    charts = (
        orders.groupBy(
            "city", "is_late", scale.bin_of(latency_micros()).alias("bin_no")
        )
        .agg(F.count("*").alias("orders"))
        .select(
            "orders",
            "city",
            flag.alias("flag"),
            F.col("bin_no").cast("string").alias("latency"),
        )
        .unpivot("orders", None, "panel", "label")
        .filter(F.col("label").isNotNull())
        .groupBy("panel", "label")
        .agg(F.sum("orders").cast("double"))
    )

    if "recent" not in get_available_panels(columns):
        return kpis.union(charts)
    # This view of recent orders shows only amounts, so only order_id and amount are kept as tie-breakers.
    recent_orders = _get_most_recent_since(
        orders.select("event_ts", "order_id", "amount"), RECENT_ROWS, cutoff_micros
    )
    return kpis.union(charts).union(
        recent_orders.select(F.lit("recent"), F.col("row_no").cast("string"), "amount")
    )


def _get_most_recent_since(
    orders: DataFrame, count: int, cutoff_micros: int | None
) -> DataFrame:
    """Compute :func:`most_recent` with an optional event-time cutoff, which must retain at least ``count`` orders."""
    candidates = conform_to_schema(orders).select(
        *_LISTED_COLUMNS, "event_ts", "ingest_ts", "is_late"
    )
    if cutoff_micros is not None:
        candidates = candidates.filter(
            F.col("event_ts") >= F.timestamp_micros(F.lit(cutoff_micros))
        )
    sort_keys = [
        F.desc_nulls_last("event_ts"),
        *map(F.asc_nulls_last, (*_LISTED_COLUMNS, "ingest_ts", "is_late")),
    ]
    return (
        candidates.orderBy(*sort_keys)
        .limit(count)
        .withColumn("latency_min", fractional_latency())
        .select(
            F.row_number().over(Window.orderBy(*sort_keys)).alias("row_no"),
            *get_recent_order_columns(orders.columns),
        )
    )


def _recent_cutoff_micros(count: int) -> Column:
    """Return an aggregate for an event-time cutoff, in microseconds, that retains at least ``count`` orders.

    Event times are hashed into ``count`` buckets. Each bucket's maximum belongs to a different order,
    so the smallest maximum is a valid cutoff. The result is null if any bucket is empty.
    """
    bucket_maxima = ", ".join(
        f"max(if(pmod(hash(event_ts), {count}) = {bucket}, event_ts, NULL))"
        for bucket in range(count)
    )
    # An empty bucket yields null, which sorts first.
    return F.unix_micros(F.sort_array(F.expr(f"array({bucket_maxima})"))[0])


def _latency_range() -> list[Column]:
    return [
        F.min(latency_micros()).alias("least_latency"),
        F.max(latency_micros()).alias("greatest_latency"),
    ]
