"""Landed trade files: header-bound reading, conforming, grading and profiling.

Landed files arrive as text lines (path, line_no, line); line 0 is the header.
Files drift: columns are renamed, dropped, added or reordered, so every file
binds its cells by the names in its own header, never by position.  The
headers (one row per file) are joined to the data lines by path; Spark
broadcasts them when its size estimate or the runtime statistics (AQE) show
they are small, and otherwise shuffles both sides.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradeloom.functions.text import (
    base_name,
    csv_cells,
    drop_trailing_cr,
    header_names,
    last_position,
    lenient_decimal,
    strict_timestamp,
)
from tradeloom.functions.time import iso_date, ntz
from tradeloom.schemas import BOUND_CELLS, MAX_COIN, MAX_SIDE, MAX_USER_ID, TRADE_FILE_COLUMNS, USER_ALIAS

BOUND_COLUMNS = ["source_file", "line_no", *BOUND_CELLS]
CONFORMED_COLUMNS = ["source_file", "line_no", "user_id", "coin", "side", "quantity", "raw_quantity", "trade_time"]

# Groups of files that lay out their ids independently.
ID_GROUPS = 1024

# Kinds of raw-contract violation, in the order they are checked.
VIOLATIONS = (
    "null_user_id", "null_coin", "null_trade_time", "bad_trade_time", "long_user_id", "long_coin", "long_side",
)


def file_headers(lines: DataFrame) -> DataFrame:
    """One row per file: path, its header text (CR removed) and header names."""
    return lines.where(F.col("line_no") == 0).select(
        "path",
        drop_trailing_cr("line").alias("header"),
    ).withColumn("names", csv_cells("header")).withColumn("raw_names", header_names("header"))


def read_trade_files(lines: DataFrame) -> DataFrame:
    """One row per data line with the cells of the bound columns as text.

    A column holds '' for an empty cell and NULL when the file's header lacks
    its name or the line has too few cells.  Nothing is trimmed.
    """
    headers = file_headers(lines).select(
        "path", *[last_position(F.col("names"), c).alias(f"_pos_{c}") for c in BOUND_CELLS]
    )
    data = lines.where(F.col("line_no") >= 1).select(
        "path", "line_no", csv_cells(drop_trailing_cr("line")).alias("_cells")
    )
    bound = data.join(headers, "path", "left")
    cells = [
        F.when(
            (F.col(f"_pos_{c}") > 0) & (F.col(f"_pos_{c}") <= F.size("_cells")),
            F.element_at("_cells", F.greatest(F.col(f"_pos_{c}"), F.lit(1))),
        ).alias(c)
        for c in BOUND_CELLS
    ]
    return bound.select(base_name("path").alias("source_file"), "line_no", *cells, "path")


def resolve_aliases(df: DataFrame, aliases: dict[str, list[str]]) -> DataFrame:
    """Fill each column from its aliases, row by row, where it is absent or ''.

    ``aliases`` maps a contract column to the header names that may stand in
    for it, in order of preference.
    """
    for column, names in aliases.items():
        value = F.col(column)
        for name in names:
            value = F.when(value.isNotNull() & (value != ""), value).otherwise(F.col(name))
        df = df.withColumn(column, value)
    return df


def conform_trade_rows(bound: DataFrame, aliases: dict[str, list[str]] | None = None) -> DataFrame:
    """Map header-bound text rows onto the raw trade contract.

    ``user_id`` falls back to the uid cell when it is absent or ''; the quantity
    text is kept in ``raw_quantity`` and parsed leniently into ``quantity``.
    No row is dropped and no value is cleaned.
    """
    resolved = resolve_aliases(bound, aliases if aliases is not None else {"user_id": [USER_ALIAS]})
    return resolved.select(
        "source_file",
        "line_no",
        "user_id",
        "coin",
        "side",
        lenient_decimal("quantity").alias("quantity"),
        F.col("quantity").alias("raw_quantity"),
        "trade_time",
        *(["path"] if "path" in bound.columns else []),
    )


def violation_flags() -> list[Column]:
    """One boolean per violation kind, over conformed text rows."""
    ts = F.col("trade_time")
    return [
        F.col("user_id").isNull(),
        F.col("coin").isNull(),
        ts.isNull(),
        ts.isNotNull() & strict_timestamp(ts).isNull(),
        F.length("user_id") > MAX_USER_ID,
        F.length("coin") > MAX_COIN,
        F.length("side") > MAX_SIDE,
    ]


def contract_violations(lines: DataFrame, conformed: DataFrame) -> DataFrame:
    """Per landed file: data rows, violating rows, acceptance and reasons.

    One violating row rejects the whole batch.  Each kind is counted with a
    partial aggregate, so a large file is summarised inside each task.
    """
    flags = violation_flags()
    per_file = conformed.groupBy("path").agg(
        F.count("*").alias("data_rows"),
        F.count_if(F.greatest(*[f.cast("int") for f in flags]) > 0).alias("bad_rows"),
        *[F.count_if(f).alias(f"_n_{k}") for k, f in zip(VIOLATIONS, flags)],
    )
    files = lines.select("path").distinct()
    graded = files.join(per_file, "path", "left")
    reasons = F.array_compact(F.array(*[F.when(F.col(f"_n_{k}") > 0, F.lit(k)) for k in VIOLATIONS]))
    return graded.select(
        base_name("path").alias("source_file"),
        F.coalesce("data_rows", F.lit(0)).cast("bigint").alias("data_rows"),
        F.coalesce("bad_rows", F.lit(0)).cast("bigint").alias("bad_rows"),
        (F.coalesce("bad_rows", F.lit(0)) == 0).alias("accepted"),
        F.array_sort(F.coalesce(reasons, F.array().cast("array<string>"))).alias("reasons"),
        "path",
    )


def row_violations() -> Column:
    """Sorted violation kinds of one conformed row (empty when it is valid)."""
    return F.array_compact(F.array(*[F.when(f, F.lit(k)) for k, f in zip(VIOLATIONS, violation_flags())]))


def quarantined_lines(conformed: DataFrame, grades: DataFrame) -> DataFrame:
    """Every data line of a rejected batch, with its own violations and the batch's reasons."""
    rejected = grades.where(~F.col("accepted")).select("path", F.col("reasons").alias("batch_reasons"))
    return conformed.join(rejected, "path").select(
        "source_file", "line_no", "user_id", "coin", "side", "raw_quantity", "trade_time",
        F.array_sort(row_violations()).alias("violations"), "batch_reasons",
    )


def id_blocks(lines: DataFrame) -> DataFrame:
    """Per file: the start of its block of ids, as many as its highest line number.

    Files are dealt into groups by the hash of their path.  Blocks are laid out within each group,
    and the groups, a fixed number, one after the other.  Where ``lines`` say when their file is loaded
    (``ingested_at``), each time has groups of its own, so that later loads get higher ids.
    """
    at = [c for c in lines.columns if c == "ingested_at"]
    before = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    spans = lines.where(F.col("line_no") >= 1).groupBy("path", *at).agg(F.max("line_no").alias("_span")).withColumn(
        "_group", F.pmod(F.xxhash64("path"), F.lit(ID_GROUPS))
    )
    group = [*at, "_group"]
    groups = spans.groupBy(*group).agg(F.sum("_span").alias("_size"))
    groups = groups.select(*group, F.coalesce(F.sum("_size").over(before(Window.partitionBy(F.lit(0)).orderBy(*group))), F.lit(0)).alias("_first"))
    within = F.coalesce(F.sum("_span").over(before(Window.partitionBy(*group).orderBy("path"))), F.lit(0))
    return spans.withColumn("_within", within).join(groups, group).select("path", *at, (F.col("_first") + F.col("_within")).alias("_start"))


def with_ids(rows: DataFrame, blocks: DataFrame, base: int, as_of: dt.datetime) -> DataFrame:
    """Add ``id`` = base + block start + line_no, and ``ingested_at``, to data rows with a path.

    The load time is that of the file's block, or ``as_of`` where blocks have none.
    """
    return rows.join(blocks, "path", "left").withColumn(
        "id", (F.lit(base).cast("bigint") + F.col("_start") + F.col("line_no"))
    ).withColumn("ingested_at", F.col("ingested_at") if "ingested_at" in blocks.columns else ntz(as_of)).drop("_start")


def profile_source_files(expected: DataFrame, lines: DataFrame) -> DataFrame:
    """Per expected file: whether it arrived, its size, header and data-row count.

    Sizes count the UTF-8 bytes of each line plus one line break.  Stray files
    that nobody expected are ignored.
    """
    stats = lines.groupBy("path").agg(
        F.sum(F.octet_length("line") + 1).cast("bigint").alias("bytes"),
        F.count_if(F.col("line_no") >= 1).cast("bigint").alias("data_rows"),
    )
    headers = lines.where("line_no = 0").groupBy("path").agg(F.max(drop_trailing_cr("line")).alias("header"))
    return expected.select("file_name", "path").join(stats, "path", "left").join(headers, "path", "left").select(
        "file_name",
        "path",
        F.col("data_rows").isNotNull().alias("file_exists"),
        "bytes",
        "header",
        "data_rows",
    )


def daily_row_count(expected: DataFrame, lines: DataFrame) -> DataFrame:
    """Per expected file: pass when it delivered data rows, fail when none."""
    counts = lines.where(F.col("line_no") >= 1).groupBy("path").agg(F.count("*").alias("_n"))
    return expected.join(counts, "path", "left").select(
        F.col("file_name").alias("source_file"),
        iso_date("logical_date").alias("date"),
        F.coalesce("_n", F.lit(0)).cast("bigint").alias("rows_loaded"),
        F.when(F.coalesce("_n", F.lit(0)) > 0, "pass").otherwise("fail").alias("status"),
    )


def _name_set(names: Column) -> Column:
    return F.array_sort(F.array_distinct(names))


def schema_drift(expected: DataFrame, lines: DataFrame, columns=TRADE_FILE_COLUMNS) -> DataFrame:
    """Per expected file: missing and unexpected header names; fail on any.

    Order is ignored, case is not; a file that never arrived misses all names.
    """
    want = F.array(*[F.lit(c) for c in columns])
    headers = file_headers(lines).select("path", "raw_names")
    joined = expected.join(headers, "path", "left")
    names = F.coalesce(F.col("raw_names"), F.array().cast("array<string>"))
    missing = _name_set(F.array_except(want, names))
    unexpected = _name_set(F.array_except(names, want))
    return joined.select(
        F.col("file_name").alias("source_file"),
        missing.alias("missing_columns"),
        unexpected.alias("unexpected_columns"),
        F.when((F.size(missing) > 0) | (F.size(unexpected) > 0), "fail").otherwise("pass").alias("status"),
    )


def registry_columns(registry: DataFrame, table: str) -> Column:
    """The (column_name, data_type, is_nullable) entries of one table as an array, for use in any query."""
    entry = F.struct("column_name", "data_type", "is_nullable").alias("entry")
    named = registry.where((F.col("table_name") == table) & F.col("column_name").isNotNull())
    return named.groupBy("column_name").agg(F.min(entry).alias("entry")).agg(F.collect_list("entry")).scalar()


def schema_diff(lines: DataFrame, registry: DataFrame, table: str = "raw.trades", ignore=None) -> DataFrame:
    """Per landed file: registry columns its header lacks, and unknown header names.

    The table's registry entries are a scalar subquery, so each file's header is
    compared with them by array functions on the file's own row; no file is
    paired with registry rows in a join.  Missing columns carry their expected
    type and nullability; the loader's own columns never count as extra.
    """
    from tradeloom.schemas import LOADER_COLUMNS

    skip = F.array(*[F.lit(n) for n in (LOADER_COLUMNS if ignore is None else ignore)]).cast("array<string>")
    files = lines.select("path").distinct().join(file_headers(lines).select("path", "raw_names"), "path", "left")
    compared = files.select(
        base_name("path").alias("source_file"),
        F.coalesce(F.array_distinct("raw_names"), F.array().cast("array<string>")).alias("_names"),
        registry_columns(registry, table).alias("_known"),
    )
    missing = F.transform(
        F.filter("_known", lambda e: ~F.array_contains("_names", e["column_name"])),
        lambda e: F.struct(
            F.lit("missing").alias("kind"), e["column_name"].alias("column_name"),
            e["data_type"].alias("expected_type"), e["is_nullable"].alias("is_nullable"),
        ),
    )
    unknown = F.array_except(F.array_except("_names", F.col("_known.column_name")), skip)
    extra = F.transform(
        unknown,
        lambda name: F.struct(
            F.lit("extra").alias("kind"), name.alias("column_name"),
            F.lit(None).cast("string").alias("expected_type"), F.lit(None).cast("boolean").alias("is_nullable"),
        ),
    )
    return compared.select("source_file", F.inline(F.concat(missing, extra)))


def missing_registry_entries(registry: DataFrame, entries: DataFrame) -> DataFrame:
    """Entries whose (table_name, column_name) the registry does not hold yet."""
    return entries.join(registry.select("table_name", "column_name"), ["table_name", "column_name"], "left_anti")


PROFILE_SOURCE_FILES_SQL = """
WITH s AS (SELECT path, sum(octet_length(encode(line)) + 1)::BIGINT AS bytes,
                  count(*) FILTER (WHERE line_no >= 1) AS data_rows,
                  max(CASE WHEN line_no = 0 THEN regexp_replace(line, '\\r$', '') END) AS header
           FROM trade_lines GROUP BY path)
SELECT e.file_name, e.path, s.path IS NOT NULL AS file_exists, s.bytes, s.header, s.data_rows
FROM expected_files e LEFT JOIN s USING (path)
"""

DAILY_ROW_COUNT_SQL = """
SELECT e.file_name AS source_file, strftime(e.logical_date, '%Y-%m-%d') AS date,
       count(l.line_no)::BIGINT AS rows_loaded,
       CASE WHEN count(l.line_no) > 0 THEN 'pass' ELSE 'fail' END AS status
FROM expected_files e LEFT JOIN trade_lines l ON l.path = e.path AND l.line_no >= 1
GROUP BY e.file_name, e.logical_date
"""

SCHEMA_DRIFT_SQL = """
WITH h AS (SELECT path, string_split(regexp_replace(line, '\\r$', ''), ',') AS names
           FROM trade_lines WHERE line_no = 0),
d AS (SELECT e.file_name,
             list_sort(list_distinct(list_filter(['user_id','coin','side','quantity','trade_time'],
                                                 lambda x: NOT list_contains(coalesce(h.names, []), x)))) AS missing_columns,
             list_sort(list_distinct(list_filter(coalesce(h.names, []),
                                                 lambda x: NOT list_contains(['user_id','coin','side','quantity','trade_time'], x)))) AS unexpected_columns
      FROM expected_files e LEFT JOIN h USING (path))
SELECT file_name AS source_file, missing_columns, unexpected_columns,
       CASE WHEN len(missing_columns) > 0 OR len(unexpected_columns) > 0 THEN 'fail' ELSE 'pass' END AS status
FROM d
"""
