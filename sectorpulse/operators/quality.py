"""Feed quality checks over the raw landed lines and the delivery manifest.

Each check aggregates first and joins second: the line tables are reduced
to per-file or per-label counts in one partially aggregated pass, and only
those small results meet the dimensions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.cells import INDEX_SECTOR, PLAIN_NUMBER, is_partial, name_date, parse_date
from .dims import bounded_broadcast, with_sector_grid

NUMERIC_COLUMNS = ("market_cap", "price_change", "change_pct", "turnover")


def _known_names(sectors: DataFrame) -> DataFrame:
    """Distinct labels that resolve: every alias and every canonical name."""
    return sectors.select(F.col("alias").alias("name")).union(sectors.select(F.col("sector").alias("name"))).distinct()


def sector_alias_resolution(quote_rows: DataFrame, sectors: DataFrame) -> DataFrame:
    """Every raw sector label of the stock feed, what it resolves to, and its line count."""
    labels = quote_rows.where(~is_partial("file_name")).groupBy(F.col("sector").alias("raw_sector")).agg(
        F.count("*").alias("lines")
    )
    aliases = sectors.groupBy("alias").agg(F.min_by("sector", "position").alias("_canonical"))
    canon = sectors.select(F.col("sector").alias("_sector")).distinct()
    joined = labels.join(bounded_broadcast(aliases), labels["raw_sector"] == aliases["alias"], "left").join(
        bounded_broadcast(canon), labels["raw_sector"] == canon["_sector"], "left"
    )
    kind = (
        F.when(F.col("raw_sector").isNull(), "null")
        .when(F.col("alias").isNotNull(), "alias")
        .when(F.col("_sector").isNotNull(), "canonical")
        .when(F.col("raw_sector") == INDEX_SECTOR, "index")
        .otherwise("unknown")
    )
    return joined.select(
        "raw_sector", F.coalesce(F.col("_canonical"), F.col("raw_sector")).alias("resolved"), kind.alias("kind"), "lines"
    )


def repeated_line_report(quote_rows: DataFrame) -> DataFrame:
    """Stock files holding exact copies of a line, with the number of extra copies.

    Lines are compared by the SHA-256 of all their cells, so that only this
    and the file name cross the network.  Each cell goes in with its length,
    and a null differs from every text.
    """
    cells = [F.col(c).cast("string") for c in quote_rows.columns]
    line = F.concat(*(F.coalesce(F.concat(F.length(c).cast("string"), F.lit(":"), c), F.lit("-")) for c in cells))
    copies = quote_rows.groupBy("file_name", F.unhex(F.sha2(line, 256)).alias("_line")).agg(F.count("*").alias("_n"))
    per_file = copies.groupBy("file_name").agg(
        F.sum("_n").alias("lines"), F.count("*").alias("distinct_lines")
    )
    return per_file.withColumn("extra", F.col("lines") - F.col("distinct_lines")).where(F.col("extra") > 0)


def partial_download_report(landed_files: DataFrame, quote_rows: DataFrame) -> DataFrame:
    """Partial downloads and whether the complete file of the same name landed, from one pass over the lines."""
    part = is_partial("file_name")
    whole = F.regexp_replace("file_name", r"\.part$", "").alias("whole")
    landed = landed_files.groupBy(whole).agg(F.bool_or(part).alias("partial"), F.bool_or(~part).alias("complete")).where("partial")
    lines = quote_rows.groupBy(whole).agg(F.count_if(part).alias("partial_lines"), F.count_if(~part).alias("complete_lines"))
    return landed.join(lines, "whole", "left").select(
        F.concat("whole", F.lit(".part")).alias("file_name"),
        F.when(F.col("complete"), F.col("whole")).alias("complete_file"),
        F.coalesce("partial_lines", F.lit(0)).cast("long").alias("partial_lines"),
        F.when(F.col("complete"), F.coalesce("complete_lines", F.lit(0))).cast("long").alias("complete_lines"),
    )


def redelivery_check(landed_files: DataFrame) -> DataFrame:
    """File names delivered more than once, first and last landing, and header agreement."""
    return (
        landed_files.groupBy("file_name")
        .agg(
            F.first("feed").alias("feed"),
            F.count("*").alias("deliveries"),
            F.min("landed_at").alias("first_landed"),
            F.max("landed_at").alias("last_landed"),
            (F.count_distinct("header") <= 1).alias("same_header"),
        )
        .where(F.col("deliveries") >= 2)
    )


def index_file_audit(index_rows: DataFrame, sectors: DataFrame) -> DataFrame:
    """Per index file: known sectors without a line, repeated names, alias-named lines, stale dates."""
    lines = index_rows.where(~is_partial("file_name")).select(
        "file_name", name_date("file_name").alias("trade_date"), "index_name", parse_date("index_date").alias("index_date")
    )
    names = lines.groupBy("file_name", "index_name").agg(F.count("*").alias("_n"))
    canon = sectors.select(F.col("sector").alias("index_name")).distinct()
    alias_only = sectors.select(F.col("alias").alias("index_name")).distinct().join(canon, "index_name", "left_anti")
    alias_counts = names.join(bounded_broadcast(alias_only), "index_name").groupBy("file_name").agg(
        F.sum("_n").alias("alias_named")
    )
    repeated = names.where(F.col("_n") > 1).groupBy("file_name").agg(
        F.sort_array(F.collect_list("index_name")).alias("repeated")
    )
    files = lines.groupBy("file_name", "trade_date").agg(
        F.coalesce(
            F.bool_or(F.col("index_date").isNotNull() & (F.col("index_date") != F.col("trade_date"))), F.lit(False)
        ).alias("stale")
    )
    grid = with_sector_grid(files.select("file_name"), sectors).withColumnRenamed("sector", "index_name")
    absent = grid.join(names.select("file_name", "index_name"), ["file_name", "index_name"], "left_anti")
    missing = absent.groupBy("file_name").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("position", "index_name"))), lambda s: s["index_name"]).alias(
            "missing"
        )
    )
    out = files.join(missing, "file_name", "left").join(repeated, "file_name", "left").join(alias_counts, "file_name", "left")
    empty = F.array().cast("array<string>")
    return out.select(
        "file_name",
        "trade_date",
        F.coalesce(F.col("missing"), empty).alias("missing"),
        F.coalesce(F.col("repeated"), empty).alias("repeated"),
        F.coalesce(F.col("alias_named"), F.lit(0)).cast("long").alias("alias_named"),
        "stale",
    )


QUARANTINE_REASONS = (
    "sector_null",
    "sector_unknown",
    "date_invalid",
    "cap_missing",
    "change_invalid",
    "pct_invalid",
    "turnover_invalid",
)


def _numeric(c, strip_commas: bool = False):
    v = F.regexp_replace(c, ",", "") if strip_commas else c
    return F.coalesce(v.rlike(PLAIN_NUMBER), F.lit(False))


def _dash(c: str):
    return F.coalesce(F.col(c) == "-", F.lit(False))


def quarantine_lines(quote_rows: DataFrame, sectors: DataFrame) -> DataFrame:
    """One row per stock line and failed check, naming the check in ``reason``.

    Lines of partial downloads and the index pseudo-stocks are not checked.
    A line may fail several checks; repeated lines appear once per copy.
    Nothing is removed from the summaries: they apply their own rules.
    """
    lines = quote_rows.where(
        ~is_partial("file_name") & (F.col("sector").isNull() | (F.col("sector") != INDEX_SECTOR))
    )
    known = bounded_broadcast(_known_names(sectors).withColumn("_known", F.lit(True)))
    lines = lines.join(known, lines["sector"] == known["name"], "left")
    checks = [
        ("sector_null", F.col("sector").isNull()),
        ("sector_unknown", F.col("sector").isNotNull() & F.col("_known").isNull()),
        ("date_invalid", parse_date("quote_date").isNull()),
        ("cap_missing", ~_dash("market_cap") & ~_numeric(F.col("market_cap"), strip_commas=True)),
        ("change_invalid", ~_dash("price_change") & ~_numeric(F.col("price_change"))),
        ("pct_invalid", ~_dash("change_pct") & ~_numeric(F.col("change_pct"))),
        (
            "turnover_invalid",
            F.col("turnover").isNotNull() & ~_dash("turnover") & ~_numeric(F.col("turnover"), strip_commas=True),
        ),
    ]
    reasons = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]), lambda r: r.isNotNull())
    return lines.select("file_name", "code", F.explode(reasons).alias("reason"))


def feed_quality_profile(quote_rows: DataFrame) -> DataFrame:
    """Per stock file and numeric column: counts of numbers, comma numbers, dashes, nulls and junk."""
    lines = quote_rows.where(~is_partial("file_name"))
    aggs = []
    for c in NUMERIC_COLUMNS:
        col = F.col(c)
        plain = _numeric(col)
        comma = ~plain & _numeric(col, strip_commas=True)
        dash = F.coalesce(col == "-", F.lit(False))
        aggs += [
            F.count_if(plain).alias(f"{c}__numbers"),
            F.count_if(comma).alias(f"{c}__commas"),
            F.count_if(dash).alias(f"{c}__dashes"),
            F.count_if(col.isNull()).alias(f"{c}__nulls"),
            F.count_if(col.isNotNull() & ~plain & ~comma & ~dash).alias(f"{c}__junk"),
        ]
    per_file = lines.groupBy("file_name").agg(*aggs)
    outcomes = ("numbers", "commas", "dashes", "nulls", "junk")
    columns = [F.struct(F.lit(c).alias("column_name"), *[F.col(f"{c}__{k}").alias(k) for k in outcomes]) for c in NUMERIC_COLUMNS]
    return per_file.select("file_name", F.inline(F.array(*columns)))


def stale_snapshot_report(quote_rows: DataFrame) -> DataFrame:
    """Stock files whose content is an older day's data saved under a newer name."""
    lines = quote_rows.where(~is_partial("file_name")).select(
        "file_name", name_date("file_name").alias("trade_date"), parse_date("quote_date").alias("qd")
    )
    per_date = lines.groupBy("file_name", "trade_date", "qd").agg(F.count("*").alias("_n"))
    per_file = per_date.groupBy("file_name", "trade_date").agg(
        F.sum("_n").alias("lines"),
        F.max(F.when(F.col("qd").isNotNull(), F.struct(F.col("_n"), F.negative(F.unix_date("qd")).alias("_neg"), "qd"))).alias(
            "_mode"
        ),
    ).select("file_name", "trade_date", "lines", F.col("_mode.qd").alias("content_date"))
    fresh = per_file.where(F.col("content_date") == F.col("trade_date")).groupBy("content_date").agg(
        F.min("file_name").alias("earlier_file")
    )
    stale = per_file.where(F.col("content_date") != F.col("trade_date"))
    return stale.join(fresh, "content_date", "left").select(
        "file_name", "trade_date", "content_date", "earlier_file", "lines"
    )


def turnover_column_resolution(landed_files: DataFrame) -> DataFrame:
    """Per landed stock file: the header column supplying turnover and whether the layout drifted."""
    stock = landed_files.where(F.col("feed") == "stock")
    common = stock.groupBy("header").agg(F.count("*").alias("_n")).orderBy(
        F.col("_n").desc(), F.col("header")
    ).first()
    common_cols = F.split(F.lit(common["header"] if common else ""), ",")
    files = stock.groupBy("file_name").agg(F.min("header").alias("header"))
    cols = F.split(F.col("header"), ",")
    pos = F.array_position(F.transform(cols, lambda c: c.contains("売買代金")), True)
    same_order = F.filter(common_cols, lambda c: F.array_contains(cols, c)) == F.filter(
        cols, lambda c: F.array_contains(common_cols, c)
    )
    return files.select(
        "file_name",
        F.when(pos > 0, F.element_at(cols, pos.cast("int"))).alias("turnover_column"),
        F.when(pos > 0, pos).cast("int").alias("position"),
        (pos == 0).alias("skipped"),
        (~same_order).alias("reordered"),
    )


def sector_coverage(summary: DataFrame, sectors: DataFrame) -> DataFrame:
    """Per date: known sectors present, the missing ones in display order, unknown names seen."""
    totals = summary.where(F.col("cap_band") == "all").select("trade_date", "sector").distinct()
    dates = totals.select("trade_date").distinct()
    grid = with_sector_grid(dates, sectors)
    present = totals.withColumn("_present", F.lit(True))
    cells = grid.join(present, ["trade_date", "sector"], "left")
    known = cells.groupBy("trade_date").agg(
        F.count_if(F.col("_present").isNotNull()).cast("int").alias("known"),
        F.transform(
            F.sort_array(F.collect_list(F.when(F.col("_present").isNull(), F.struct("position", "sector")))),
            lambda s: s["sector"],
        ).alias("missing"),
    )
    canon = sectors.select("sector").distinct()
    unknown = totals.join(bounded_broadcast(canon), "sector", "left_anti").groupBy("trade_date").agg(
        F.sort_array(F.collect_list("sector")).alias("unknown")
    )
    return known.join(unknown, "trade_date", "left").select(
        "trade_date", "known", "missing", F.coalesce(F.col("unknown"), F.array().cast("array<string>")).alias("unknown")
    )

