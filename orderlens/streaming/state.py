"""Stateful streaming operators that support retractions, backed by Spark's state store.

Spark's streaming aggregations can add a row to a total, but cannot retract the row it replaces. These two operators
can. They emit a *changelog*: ``sign`` is -1 for a retracted row and +1 for an inserted one. A sum weighted by
``sign`` gives the current total.

A micro-batch looks up only the keys it contains. Each task pre-aggregates its rows by key, so a hot key sends only
a few rows to the stateful operator. Adjacent ids are bucketed into one compressed state row, which avoids most calls
into Python. Python handles the records in that row as text and leaves parsing them to Spark.
"""

from __future__ import annotations

import json
import sys
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import chain
from operator import itemgetter

import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from orderlens.model import TableSpec, to_ddl_schema
from orderlens.operators.frames import union_by_name
from orderlens.operators.search import JSON_OPTIONS

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SIGN_COLUMN = "sign"
IDS_PER_STATE_ROW = 2048
SIGN_BIT = -(2**63)
WIDE_INTEGER_TYPE = "decimal(34,0)"
# Layout of a serialized version: key, timestamp and record id (16 hex digits each), then the row as JSON.
KEY = slice(16)
STAMP = slice(16, 48)
ROW = slice(48, None)


def version_changes(
    versions: Mapping[TableSpec, DataFrame],
    select_version: Callable = max,
    emit_stored: bool = True,
) -> DataFrame:
    """Return a changelog of each key's selected version: the latest, or the earliest if ``select_version`` is ``min``.

    Rows without ``changed_at`` are stored rows and sort before all others. If ``emit_stored`` is false, they take
    part in version selection but are not emitted. The result has one struct column per table; extract one with
    ``filter_table_changes``. Only columns present in the input are kept, so callers should drop unused ones first.
    """
    version_sort_key = itemgetter(STAMP)

    def build_payload(table: TableSpec) -> Column:
        columns = [
            column for column in table.columns if column in versions[table].columns
        ]
        return F.struct(
            *columns, F.unix_micros("changed_at").alias("changed_at")
        ).alias(table.name)

    def serialize_versions(table: TableSpec, df: DataFrame) -> DataFrame:
        hex_fields = map(
            _to_sortable_hex,
            (F.col(table.key), F.unix_micros("changed_at"), F.zeroifnull("record_id")),
        )
        row_json = F.when(
            F.col("changed_at").isNotNull() | emit_stored,
            _to_json(build_payload(table)),
        )
        group_key = F.concat_ws(
            " ", F.lit(table.name), _key_bucket(table.key, IDS_PER_STATE_ROW)
        )
        return df.select(
            group_key.alias("group"),
            F.concat_ws("", *hex_fields, row_json).alias("line"),
        )

    def deduplicate_by_key(lines: Iterable[str]) -> dict[str, str]:
        selected = {}
        for line in lines:
            key = line[KEY]
            selected[key] = (
                select_version(selected[key], line, key=version_sort_key)
                if key in selected
                else line
            )
        return selected

    def merge_versions(
        state_lines: list[str], incoming_lines: Iterable[str]
    ) -> tuple[Iterable[str], list[tuple]]:
        selected = deduplicate_by_key(state_lines)
        changes = []
        for key, line in deduplicate_by_key(incoming_lines).items():
            previous = selected.get(key, "")
            if (
                not previous
                or select_version(previous, line, key=version_sort_key) != previous
            ):
                selected[key] = line
                changes += [
                    (sign, row)
                    for sign, row in ((-1, previous[ROW]), (1, line[ROW]))
                    if row
                ]
        return selected.values(), changes

    serialized_df = union_by_name(
        serialize_versions(*source) for source in versions.items()
    )
    changes_df = _apply_keyed_state(
        serialized_df,
        lambda lines: deduplicate_by_key(lines).values(),
        merge_versions,
        {SIGN_COLUMN: "int", "row": "string"},
    )
    schema = StructType(
        [df.select(build_payload(table)).schema[0] for table, df in versions.items()]
    )

    def restore_timestamp(name: str) -> Column:
        return (
            F.col(name)
            .withField("changed_at", F.timestamp_micros(f"{name}.changed_at"))
            .alias(name)
        )

    # The generator blocks predicate pushdown, so each row is parsed only once.
    parsed_df = changes_df.select(
        SIGN_COLUMN, F.inline(F.array(F.from_json("row", schema, JSON_OPTIONS)))
    )
    return parsed_df.select(
        SIGN_COLUMN, *(restore_timestamp(table.name) for table in versions)
    )


def filter_table_changes(table: TableSpec, changes_df: DataFrame) -> DataFrame:
    """Extract one table's changelog from the output of ``version_changes``."""
    return changes_df.dropna(subset=table.name).select(SIGN_COLUMN, f"{table.name}.*")


def aggregate_changes(
    changelog_df: DataFrame,
    key_columns: Sequence[str],
    group_columns: Sequence[str],
    measures: Sequence[str],
    derive_results: Callable[[Column], Column],
    ids_per_row: Sequence[int] = (IDS_PER_STATE_ROW,),
) -> DataFrame:
    """Incrementally aggregate a changelog by ``key_columns``, and emit a changelog of the derived results.

    A key's totals are an array with one struct per combination of ``group_columns``, holding the sums of the integer
    ``measures``. Groups whose sums are all zero are dropped. ``derive_results`` maps that array to an array of
    distinct result structs. Each key must have few groups, such as calendar days. Key columns must be integers, and
    ``ids_per_row`` gives the bucket size for each: the number of adjacent values that share a state row.
    """
    signed_values = F.concat_ws(
        " ",
        *(
            F.zeroifnull(measure).cast(WIDE_INTEGER_TYPE) * F.col(SIGN_COLUMN)
            for measure in measures
        ),
    )
    serialized_df = changelog_df.select(
        F.concat_ws(
            " ",
            *(
                _key_bucket(*bucket_spec)
                for bucket_spec in zip(key_columns, ids_per_row, strict=True)
            ),
        ).alias("group"),
        F.concat_ws(
            "\t", _to_json(*key_columns), _to_json(*group_columns), signed_values
        ).alias("line"),
    )
    json_prefix_template = "{" + ",".join(f'"{measure}":%s' for measure in measures)

    def format_totals_json(totals: dict[str, str]) -> str:
        return ",".join(
            json_prefix_template % tuple(sums.split())
            + ("}" if group_json == "{}" else "," + group_json[1:])
            for group_json, sums in totals.items()
        )

    def merge_totals(
        state_lines: list[str], incoming_lines: Iterable[str]
    ) -> tuple[Iterable[str], list[tuple]]:
        before = _totals(state_lines)
        after = _totals(chain(state_lines, incoming_lines))
        changes = [
            (
                f'{{"key":{key_json},"before":[{format_totals_json(before[key_json])}],"after":[{format_totals_json(totals)}]}}',
            )
            for key_json, totals in after.items()
            if totals != before[key_json]
        ]
        return _serialize_totals(after), changes

    totals = F.array(
        F.struct(
            *group_columns,
            *(
                F.col(measure).cast(WIDE_INTEGER_TYPE).alias(measure)
                for measure in measures
            ),
        )
    )
    schema = changelog_df.select(
        F.struct(*key_columns).alias("key"),
        totals.alias("before"),
        totals.alias("after"),
    ).schema
    return (
        _apply_keyed_state(
            serialized_df,
            lambda lines: _serialize_totals(_totals(lines)),
            merge_totals,
            {"change": "string"},
        )
        .select(F.inline(F.array(F.from_json("change", schema, JSON_OPTIONS))))
        .withColumns(
            {name: derive_results(F.col(name)) for name in ("before", "after")}
        )
        .withColumns(
            {
                "lost": F.array_except("before", "after"),
                "gained": F.array_except("after", "before"),
            }
        )
        .selectExpr("key", f"stack(2, -1, lost, 1, gained) AS ({SIGN_COLUMN}, rows)")
        .select(SIGN_COLUMN, "key.*", F.inline("rows"))
    )


def array_sum(values: Column) -> Column:
    """Sum an array of integer measure values."""
    return F.aggregate(
        values,
        F.lit(0).cast(WIDE_INTEGER_TYPE),
        lambda acc, x: (acc + x).cast(WIDE_INTEGER_TYPE),
    )


def resolve_changelog(changelog_df: DataFrame) -> DataFrame:
    """Return the rows of a stored changelog that have not been retracted."""
    net_df = changelog_df.groupBy(changelog_df.drop(SIGN_COLUMN).columns).agg(
        F.sum(SIGN_COLUMN).alias(SIGN_COLUMN)
    )
    return net_df.where(F.col(SIGN_COLUMN) > 0).drop(SIGN_COLUMN)


def compress_bytes(data: bytes) -> bytes:
    """Compress a value for the shuffle or the state store."""
    return len(data).to_bytes(8, "big") + pa.compress(data, "zstd", asbytes=True)


def decompress_bytes(compressed: bytes) -> bytes:
    return pa.decompress(
        compressed[8:], int.from_bytes(compressed[:8], "big"), "zstd", asbytes=True
    )


def _apply_keyed_state(
    serialized_df: DataFrame,
    pre_aggregate: Callable[[list[str]], Iterable[str]],
    merge_state: Callable[
        [list[str], Iterable[str]], tuple[Iterable[str], list[tuple]]
    ],
    output_types: dict[str, str],
) -> DataFrame:
    """Merge each ``line`` into the state of its ``group``, after a map-side combine with ``pre_aggregate``.

    ``merge_state`` takes the state lines and the incoming lines, and returns the new state lines and the rows to
    emit, which must match ``output_types``.
    """

    def compress_lines(lines: Iterable[str]) -> bytes:
        return compress_bytes("\n".join([*lines, ""]).encode())

    def decompress_lines(value: bytes) -> list[str]:
        return decompress_bytes(value).decode().split("\n")[:-1]

    def combine_batches(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            lines_by_group = defaultdict(list)
            for group, line in zip(pdf["group"].tolist(), pdf["line"].tolist()):
                lines_by_group[group].append(line)
            yield pd.DataFrame(
                zip(
                    lines_by_group,
                    map(compress_lines, map(pre_aggregate, lines_by_group.values())),
                ),
                columns=["group", "offers"],
            )

    def update_state(
        _: tuple, batches: Iterable[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        state_lines = decompress_lines(state.get[0]) if state.exists else []
        incoming_chunks = (
            decompress_lines(value)
            for pdf in batches
            for value in pdf["offers"].tolist()
        )
        updated_lines, changes = merge_state(
            state_lines, chain.from_iterable(incoming_chunks)
        )
        if (updated_lines := list(updated_lines)) != state_lines:
            state.update((compress_lines(updated_lines),))
        if changes:
            yield pd.DataFrame(changes, columns=list(output_types))

    grouped = serialized_df.mapInPandas(
        combine_batches, "group string, offers binary"
    ).groupBy("group")
    schema = to_ddl_schema(output_types)
    return grouped.applyInPandasWithState(
        update_state, schema, "lines binary", "append", GroupStateTimeout.NoTimeout
    )


def _totals(lines: Iterable[str]) -> dict[str, dict[str, str]]:
    """Sum the measures in serialized lines by key and group, dropping groups whose sums are all zero."""
    totals_by_key = defaultdict(dict)
    for line in lines:
        key, group, sums = line.split("\t")
        totals = totals_by_key[key]
        if group in totals:
            sums = " ".join(
                [
                    str(int(a) + int(b))
                    for a, b in zip(totals.pop(group).split(), sums.split())
                ]
            )
        if sums.strip("0 "):
            totals[group] = sums
    return totals_by_key


def _serialize_totals(totals_by_key: dict[str, dict[str, str]]) -> list[str]:
    return [
        f"{key}\t{group}\t{sums}"
        for key, totals in totals_by_key.items()
        for group, sums in totals.items()
    ]


def _to_sortable_hex(number: Column) -> Column:
    """Encode a signed integer as 16 order-preserving hex digits. Null is encoded as dashes, which sort first."""
    digits = F.lpad(F.hex(number.cast("long").bitwiseXOR(SIGN_BIT)), 16, "0")
    return F.coalesce(digits, F.lit("-" * 16))


def _key_bucket(key: str, bucket_size: int) -> Column:
    return F.col(key) - F.pmod(key, F.lit(bucket_size))


def _to_json(*columns: Column | str) -> Column:
    return F.to_json(F.struct(*columns), JSON_OPTIONS)
