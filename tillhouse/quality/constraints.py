"""Report violations of the source schema's constraints in the tables and feeds."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.rules import any_of, count_or_zero, first_matching_label
from tillhouse.operators.sizing import scale_tasks_to_input
from tillhouse.operators.stack import union_all
from tillhouse.quality import rules
from tillhouse.scratch import materialize
from tillhouse.sources.schemas import PRIMARY_KEYS, SOURCE_SCHEMAS, required_columns
from tillhouse.sources.source import Source

TableReader = Callable[[str], DataFrame]


def required_value_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count nulls in each required column, scanning each table once."""
    source = Source(spark, source_dir)
    return union_all(
        _with_table_name(table, count_nulls(source.table(table), columns))
        for table, columns in rules.REQUIRED_VALUES.items()
    )


def duplicate_key_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count duplicate keys per unique constraint, and how many of them have conflicting rows."""
    source = Source(spark, source_dir)
    duplicates_df = union_all(
        _with_table_name(table, summarise_duplicate_keys(source.table(table), key))
        for table, key in rules.UNIQUE_KEYS
    )
    with scale_tasks_to_input(duplicates_df):
        return materialize(duplicates_df)


def value_limit_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report feed values that are non-positive, out of range or too long to store."""
    source = Source(spark, source_dir)
    rules_by_feed = {
        "product_updates": rules.product_rules(),
        "incoming_customers": rules.customer_rules(),
        "incoming_order_items": rules.fact_line_rules(),
    }
    return union_all(
        _with_table_name(table, find_invalid_values(source.table(table), value_rules))
        for table, value_rules in rules_by_feed.items()
    ).distinct()


def foreign_key_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count orphan rows and distinct orphan values for each foreign key in the tables and feeds."""
    return count_orphans(Source(spark, source_dir).table, rules.FOREIGN_KEYS)


def source_constraint_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validate a copy of the eight source tables against all source database constraints."""
    return count_violations(
        Source(spark, source_dir).table,
        {table: rules.source_rules(table) for table in SOURCE_SCHEMAS},
        [key for key in rules.FOREIGN_KEYS if key.table in SOURCE_SCHEMAS],
    )


def count_violations(
    read_table: TableReader,
    rules_by_table: Mapping[str, rules.TableRules],
    foreign_keys: Sequence[rules.ForeignKey],
) -> DataFrame:
    """Return one row per constraint: `table_name`, `columns`, `rule` and the `bad_rows` count."""
    result_dfs = [
        count_orphans(read_table, foreign_keys).selectExpr(
            "table_name",
            "column_name AS columns",
            "'no_parent' AS rule",
            "orphan_rows AS bad_rows",
        )
    ]
    for table, (value_rules, unique_keys) in rules_by_table.items():
        df = read_table(table)
        count_structs = [
            _named_struct(
                columns=F.lit(column), rule=F.lit(rule), bad_rows=F.count_if(is_invalid)
            )
            for column, rule, is_invalid in value_rules
        ]
        duplicates_df = union_all(
            summarise_duplicate_keys(df.select(key), key) for key in unique_keys
        ).selectExpr(
            "key_columns AS columns", "'repeated' AS rule", "surplus_rows AS bad_rows"
        )
        result_dfs.append(
            _with_table_name(
                table, _aggregate_counts(df, count_structs).unionByName(duplicates_df)
            )
        )
    return union_all(result_dfs)


def count_orphans(
    read_table: TableReader, foreign_keys: Sequence[rules.ForeignKey]
) -> DataFrame:
    """Return `rows_checked`, `orphan_rows` and `orphan_values` for each foreign key.

    Each table is scanned once, emitting its ids for every foreign key in which it is the child or
    a parent. One aggregation replaces a join per foreign key, and partial aggregation reduces hot
    keys before the shuffle.
    """
    tables = dict.fromkeys(
        table for key in foreign_keys for table in (key.table, *key.parents)
    )
    is_orphan = ~F.col("has_parent")
    counts_df = (
        union_all(
            _extract_foreign_key_values(read_table, table, foreign_keys)
            for table in tables
        )
        .groupBy("key", "value")
        .agg(
            F.count_if(~F.col("is_parent")).alias("rows"),
            F.max("is_parent").alias("has_parent"),
        )
        .groupBy("key")
        .agg(
            F.sum("rows").alias("rows_checked"),
            F.sum(F.when(is_orphan, F.col("rows"))).alias("orphan_rows"),
            F.count_if(is_orphan).alias("orphan_values"),
        )
    )
    key_metadata = [
        _named_struct(
            key=F.lit(index), table_name=F.lit(key.table), column_name=F.lit(key.column)
        )
        for index, key in enumerate(foreign_keys)
    ]
    return (
        counts_df.sparkSession.tvf.inline(F.array(key_metadata))
        .join(counts_df, "key", "left")
        .withColumns({name: count_or_zero(name) for name in counts_df.columns[1:]})
        .drop("key")
    )


def count_schema_violations(source: Source) -> DataFrame:
    """Count primary keys with duplicates or missing required values, per table and `breach`."""
    violation_type = first_matching_label(
        {
            "repeated key": F.col("rows") > 1,
            "missing required value": F.col("incomplete"),
        }
    )

    def label_violations(table: str) -> DataFrame:
        is_incomplete = any_of(F.col(name).isNull() for name in required_columns(table))
        return (
            source.table(table)
            .groupBy(PRIMARY_KEYS[table])
            .agg(F.count("*").alias("rows"), F.max(is_incomplete).alias("incomplete"))
            .select(F.lit(table).alias("table_name"), violation_type.alias("breach"))
        )

    violations_df = union_all(map(label_violations, PRIMARY_KEYS)).dropna()
    return violations_df.groupBy("table_name", "breach").agg(F.count("*").alias("keys"))


def count_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return `rows_checked` and `null_rows` for each `column_name`."""
    row_count = F.count("*")
    count_structs = [
        _named_struct(
            column_name=F.lit(name),
            rows_checked=row_count,
            null_rows=row_count - F.count(name),
        )
        for name in columns
    ]
    return _aggregate_counts(df, count_structs)


def summarise_duplicate_keys(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return a one-row summary of duplicates on `key_columns`, ignoring keys that contain a null.

    A key has conflicting rows if any other column has a different min and max, or is only partly
    null. Both checks support partial aggregation, so a key's rows are never collected.
    """
    has_conflict = any_of(
        ~F.min(name).eqNullSafe(F.max(name)) | ~F.count(name).isin(0, F.count("*"))
        for name in df.columns
        if name not in key_columns
    )
    return (
        df.dropna(subset=list(key_columns))
        .groupBy(*key_columns)
        .agg(F.count("*").alias("rows"), has_conflict.alias("differs"))
        .filter(F.col("rows") > 1)
        .agg(
            F.lit(",".join(key_columns)).alias("key_columns"),
            F.count("*").alias("repeated_keys"),
            count_or_zero(F.sum(F.col("rows") - 1)).alias("surplus_rows"),
            F.count_if("differs").alias("conflicting_keys"),
        )
    )


def find_invalid_values(
    df: DataFrame, value_rules: Sequence[rules.ValueRule]
) -> DataFrame:
    """Return `record_id` (the first input column), `column_name` and `rule` for each violation."""
    rule_results = [
        _named_struct(column_name=F.lit(column), rule=F.lit(rule), broken=is_invalid)
        for column, rule, is_invalid in value_rules
    ]
    return (
        df.filter(any_of(rule.broken for rule in value_rules))
        .select(
            F.col(df.columns[0]).alias("record_id"), F.inline(F.array(rule_results))
        )
        .filter("broken")
        .drop("broken")
    )


def _extract_foreign_key_values(
    read_table: TableReader, table: str, foreign_keys: Sequence[rules.ForeignKey]
) -> DataFrame:
    key_structs = [
        _named_struct(
            key=F.lit(index), value=F.col(key.column), is_parent=F.lit(is_parent)
        )
        for index, key in enumerate(foreign_keys)
        for is_parent, tables in ((False, [key.table]), (True, key.parents))
        if table in tables
    ]
    return (
        read_table(table).select(F.inline(F.array(key_structs))).dropna(subset="value")
    )


def _aggregate_counts(df: DataFrame, count_structs: list[Column]) -> DataFrame:
    return df.agg(F.array(count_structs).alias("counts")).select(F.inline("counts"))


def _with_table_name(table: str, df: DataFrame) -> DataFrame:
    return df.select(F.lit(table).alias("table_name"), "*")


def _named_struct(**fields: Column) -> Column:
    return F.struct([value.alias(name) for name, value in fields.items()])
