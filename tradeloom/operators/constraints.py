"""Column constraints: not_null, unique and accepted_values, and their reports.

A constraint passes when it finds no failing rows.  ``run_constraints`` folds
all not_null tests of a model into one aggregation and each unique or
accepted_values test into one grouped count, then unions the result rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeloom.schemas import ACCEPTED_COINS, ACCEPTED_SIDES, ACCEPTED_VALUES, CONSTRAINTS


def not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows where ``col`` is NULL."""
    return df.where(F.col(col).isNull())


def unique(df: DataFrame, col: str) -> DataFrame:
    """Non-NULL values of ``col`` seen more than once, with their counts."""
    return df.where(F.col(col).isNotNull()).groupBy(col).count().where(F.col("count") > 1)


def accepted_values(df: DataFrame, col: str, values: Sequence[str]) -> DataFrame:
    """Distinct non-NULL values outside ``values``, with their counts."""
    return df.where(F.col(col).isNotNull() & ~F.col(col).isin(list(values))).groupBy(col).count()


def _result(model: str, column: str, test: str, failures) -> list:
    return [F.lit(model), F.lit(column), F.lit(test), failures.cast("bigint")]


def run_constraints(
    models: Mapping[str, DataFrame],
    spec: Sequence[tuple[str, str, str]] = CONSTRAINTS,
    accepted: Mapping[tuple[str, str], Sequence[str]] = ACCEPTED_VALUES,
) -> DataFrame:
    """One row per constraint: model, column_name, test, failures, status."""
    parts = []
    for model, df in models.items():
        tests = [(c, t) for m, c, t in spec if m == model]
        if not tests:
            continue
        aggs = []
        for column, test in tests:
            if test == "not_null":
                aggs.append(F.struct(*_result(model, column, test, F.count_if(F.col(column).isNull()))))
        if aggs:
            parts.append(df.agg(F.array(*aggs).alias("r")).select(F.inline("r")))
        for column, test in tests:
            if test == "not_null":
                continue
            failing = unique(df, column) if test == "unique" else accepted_values(df, column, accepted[(model, column)])
            parts.append(failing.agg(F.count("*").alias("n")).select(*_result(model, column, test, F.col("n"))))
    out = reduce(DataFrame.unionAll, parts)
    out = out.toDF("model", "column_name", "test", "failures")
    return out.withColumn("status", F.when(F.col("failures") == 0, "pass").otherwise("fail"))


def null_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Per column: NULL rows, total rows and whether the column has no NULL."""
    columns = list(columns or df.columns)
    row = df.agg(
        F.count("*").alias("_total"),
        *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(columns)],
    )
    pairs = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("null_rows")) for i, c in enumerate(columns)]
    )
    return row.select(F.inline(pairs), F.col("_total").alias("total_rows")).select(
        "column_name", "null_rows", "total_rows", (F.col("null_rows") == 0).alias("passed")
    )


def accepted_values_report(
    staged: DataFrame, spec: Mapping[str, Sequence[str]] | None = None
) -> DataFrame:
    """Per checked column, each distinct non-NULL value outside its list, with rows."""
    spec = spec or {"coin": ACCEPTED_COINS, "side": ACCEPTED_SIDES}
    pairs = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.when(~F.col(c).isin(list(v)), F.col(c)).alias("value"),
            )
            for c, v in spec.items()
        ]
    )
    return (
        staged.select(F.inline(pairs))
        .where(F.col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(F.count("*").alias("rows"))
    )


NOT_NULL_PROFILE_SQL = """
SELECT column_name, null_rows, total_rows, null_rows = 0 AS passed FROM (
  SELECT unnest(['id','user_id','coin','side','quantity','raw_quantity','trade_time','source_file','ingested_at']) AS column_name,
         unnest([count(*) - count(id), count(*) - count(user_id), count(*) - count(coin), count(*) - count(side),
                 count(*) - count(quantity), count(*) - count(raw_quantity), count(*) - count(trade_time),
                 count(*) - count(source_file), count(*) - count(ingested_at)]) AS null_rows,
         count(*) AS total_rows
  FROM raw_trades)
"""

ACCEPTED_VALUES_VIOLATIONS_SQL = """
WITH s AS ({stage_trades})
SELECT 'coin' AS column_name, coin AS value, count(*) AS rows FROM s
WHERE coin IS NOT NULL AND coin NOT IN ('BTC','ETH','USDT','SOL') GROUP BY coin
UNION ALL
SELECT 'side', side, count(*) FROM s
WHERE side IS NOT NULL AND side NOT IN ('buy','sell') GROUP BY side
"""


def _constraint_sql(model: str, column: str, test: str) -> str:
    if test == "not_null":
        body = f"SELECT count(*) FROM {model} WHERE {column} IS NULL"
    elif test == "unique":
        body = f"SELECT count(*) FROM (SELECT {column} FROM {model} WHERE {column} IS NOT NULL GROUP BY {column} HAVING count(*) > 1)"
    else:
        values = ", ".join(f"'{v}'" for v in ACCEPTED_VALUES[(model, column)])
        body = f"SELECT count(DISTINCT {column}) FROM {model} WHERE {column} NOT IN ({values})"
    return (
        f"SELECT '{model}' AS model, '{column}' AS column_name, '{test}' AS test, ({body}) AS failures, "
        f"CASE WHEN ({body}) = 0 THEN 'pass' ELSE 'fail' END AS status"
    )


# The declared constraints as one statement over views named after the models.
RUN_CONSTRAINTS_SQL = "\nUNION ALL\n".join(_constraint_sql(m, c, t) for m, c, t in CONSTRAINTS)
