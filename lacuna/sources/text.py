"""Read and write headerless CSV: `i,j,value` for entries and predictions, `i,j` for requests.

Quoting is not supported, and extra trailing fields are ignored.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    expr,
    get,
    inline,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    right,
    sha2,
    size,
    split,
    struct,
    when,
)

from lacuna.errors import InputError
from lacuna.functions.cells import is_finite
from lacuna.operators.joins import skew_join
from lacuna.sources.storage import durable, replace_output, write_table

# Accepted index and value formats. Possessive quantifiers prevent backtracking on long malformed input.
INDEX_PATTERN = r"\A\+?[0-9]++\z"
VALUE_PATTERN = r"\A *+[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"

REQUEST_FIELDS = {"i": (INDEX_PATTERN, "bigint"), "j": (INDEX_PATTERN, "bigint")}
ENTRY_FIELDS = {**REQUEST_FIELDS, "value": (VALUE_PATTERN, "double")}

# Even with every character escaped, a name of this length fits the usual 255-byte file name limit.
MAX_PLAIN_NAME_LENGTH = 80

# Number of line IDs per bucket in the range join that matches lines to their file splits.
LINE_ID_BUCKET_SIZE = 2**20

ERROR_COLUMNS = ("line_id", "data_file", "reason", "line")


def read_lines(spark: SparkSession, path: str, numbered: bool = False) -> DataFrame:
    """Read a file, directory or glob as `line_id, data_file, line, split`, with `data_file` set to `path`.

    `line_id` is unique, and `resolve_error_locations` uses `split` to map it to a file and line number.
    If `numbered` is set, it is the 1-based line number across all files in name order. This requires
    checkpointing the text to keep the splits stable while they are counted.
    """
    lines = spark.read.text(path).select(
        monotonically_increasing_id().alias("line_id"),
        col("value").alias("line"),
        expr(
            "struct(_metadata.file_path AS file, _metadata.file_block_start AS offset) AS split"
        ),
    )
    if numbered:
        lines = durable(lines)
        offsets = _compute_split_offsets(lines, Window.orderBy("split")).select(
            "split", "shift"
        )
        lines = lines.join(offsets, "split").withColumn(
            "line_id", expr("line_id + shift")
        )
    return lines.select("line_id", lit(path).alias("data_file"), "line", "split")


def resolve_error_locations(errors: DataFrame, lines: DataFrame) -> DataFrame:
    """Set each error's `data_file` to its source file and `line_id` to its 1-based line number in that file.

    This rescans the `read_lines` output without parsing it. Lines from a table have no `split` and keep their IDs.
    """
    if "split" not in lines.columns:
        return errors
    splits = _compute_split_offsets(
        lines, Window.partitionBy("split.file").orderBy("split.offset")
    )
    split_buckets = splits.withColumn(
        "stretch",
        expr(
            f"explode(sequence(first DIV {LINE_ID_BUCKET_SIZE}, last DIV {LINE_ID_BUCKET_SIZE}))"
        ),
    )
    joined = skew_join(
        errors.withColumn("stretch", expr(f"line_id DIV {LINE_ID_BUCKET_SIZE}")),
        split_buckets,
        "stretch",
    )
    location_cols = {"line_id": expr("line_id + shift"), "data_file": col("split.file")}
    return (
        joined.filter("line_id BETWEEN first AND last")
        .withColumns(location_cols)
        .select(*errors.columns)
    )


def parse_entries(lines: DataFrame) -> DataFrame:
    """Parse lines into `i`, `j`, `value` and `reason` ('short', 'bad_index', 'bad_value', or null if valid)."""
    is_bad_value = ~coalesce(is_finite(col("value")), lit(False))
    reason = coalesce("reason", when(is_bad_value, "bad_value"))
    return _parse(lines, ENTRY_FIELDS).withColumn("reason", reason)


def parse_requests(lines: DataFrame) -> DataFrame:
    """Parse lines into `i`, `j` and `reason` ('short', 'bad_index', or null if valid)."""
    return _parse(lines, REQUEST_FIELDS)


def filter_valid_lines(parsed: DataFrame) -> DataFrame:
    return parsed.filter(col("reason").isNull()).drop("line", "reason", "split")


def filter_invalid_lines(parsed: DataFrame) -> DataFrame:
    return parsed.filter(col("reason").isNotNull()).select(*ERROR_COLUMNS)


def raise_on_invalid_lines(errors: DataFrame) -> None:
    """Raise `InputError` with the details of one invalid line, if there are any."""
    error = errors.first()
    if error:
        details = (
            f"{name}={value!r}"
            for name, value in error.asDict().items()
            if value is not None
        )
        raise InputError(f"faulty input: {', '.join(details)}")


def validate_lines(
    parsed: DataFrame, quarantine: str | None = None, strict: bool = False
) -> DataFrame:
    """Return the valid lines and write the invalid ones to the `quarantine` table.

    Invalid lines fail the job if `strict` is set or no quarantine is given, so they are never silently dropped.
    """
    errors = resolve_error_locations(filter_invalid_lines(parsed), parsed)
    if quarantine:
        errors = write_table(errors, quarantine)
    if strict or not quarantine:
        raise_on_invalid_lines(errors)
    return filter_valid_lines(parsed)


def read_entries(
    spark: SparkSession, path: str, quarantine: str | None = None, strict: bool = False
) -> DataFrame:
    """Read `i,j,value` text as typed entries, keeping zeros and duplicates. See `validate_lines` for error handling."""
    return validate_lines(
        parse_entries(read_lines(spark, path)), quarantine, strict
    ).select(*ENTRY_FIELDS)


def read_requests(
    spark: SparkSession, path: str, quarantine: str | None = None, strict: bool = False
) -> DataFrame:
    """Read `i,j` text as typed requests, keeping duplicates. See `validate_lines` for error handling."""
    return validate_lines(
        parse_requests(read_lines(spark, path)), quarantine, strict
    ).select(*REQUEST_FIELDS)


def write_predictions(
    predictions: DataFrame,
    path: str,
    folder_per: str | None = None,
    order_by: str | None = None,
    single_file: bool = False,
) -> DataFrame:
    """Write `i,j,value` lines, replacing any previous output, and read them back.

    Doubles round-trip exactly, and nulls are written as empty fields. `folder_per` is the column to
    partition the output by. With `order_by`, rows are sorted by that column across part files in name
    order. `single_file` writes each directory from one task, so it is only suitable for small results.
    """
    return _write(
        predictions, list(ENTRY_FIELDS), path, folder_per, order_by, single_file
    )


def sanitize_folder_name(name: Column) -> Column:
    """Return `name` if it is a portable directory name, otherwise its sanitized suffix plus a SHA-256 hash."""
    suffix = regexp_replace(
        right(name, lit(MAX_PLAIN_NAME_LENGTH)), "[^A-Za-z0-9._-]", "_"
    )
    is_portable = name.rlike(rf"\A[ -~]{{1,{MAX_PLAIN_NAME_LENGTH}}}\z")
    return when(is_portable, name).otherwise(concat_ws("-", suffix, sha2(name, 256)))


def write_requests(requests: DataFrame, path: str) -> DataFrame:
    """Write `i,j` lines, replacing any previous output, and read them back."""
    return _write(requests, list(REQUEST_FIELDS), path)


def _compute_split_offsets(lines: DataFrame, window: WindowSpec) -> DataFrame:
    """Compute each split's `first` and `last` ID, and the `shift` from its IDs to line numbers within `window`."""
    splits = lines.groupBy("split").agg(
        F.min("line_id").alias("first"), F.max("line_id").alias("last")
    )
    return splits.withColumn(
        "shift", F.sum(expr("last - first + 1")).over(window) - col("last")
    )


def _parse(lines: DataFrame, fields: dict[str, tuple[str, str]]) -> DataFrame:
    def parse_field(index: int, pattern: str, data_type: str) -> Column:
        text = get("parts", index)
        return when(text.rlike(pattern), text.try_cast(data_type))

    parsed_cols = [
        parse_field(index, *spec).alias(name)
        for index, (name, spec) in enumerate(fields.items())
    ]
    has_missing_fields = (size("parts") < len(fields)).alias("short")
    # A generator blocks predicate pushdown, so downstream filters do not parse the line again.
    inlined_cols = inline(array(struct(*parsed_cols, has_missing_fields)))
    reason = expr(
        "CASE WHEN short THEN 'short' WHEN i IS NULL OR j IS NULL THEN 'bad_index' END"
    )
    return (
        lines.withColumn("parts", split("line", ",", len(fields) + 1))
        .select(*lines.columns, inlined_cols)
        .select(*lines.columns, *fields, reason.alias("reason"))
    )


def _write(
    df: DataFrame,
    fields: Sequence[str],
    path: str,
    folder_per: str | None = None,
    order_by: str | None = None,
    single_file: bool = False,
) -> DataFrame:
    spark = df.sparkSession
    partition_cols = [folder_per] if folder_per else []
    if single_file:
        df = df.repartition(*partition_cols) if partition_cols else df.repartition(1)
    if order_by:
        sort = df.sortWithinPartitions if single_file else df.orderBy
        df = sort(*partition_cols, order_by)
    df = df.select(*partition_cols, *fields)
    replace_output(spark, df.write.format("csv").partitionBy(*partition_cols), path)
    return spark.read.schema(df.schema).csv(path, mode="FAILFAST").select(*df.columns)
