"""Mix sources to target weights by capped water-filling, using only DataFrame operations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.documents import (
    DOC_KEY_COLUMNS,
    WHITESPACE,
    document_key,
    select_with_doc_key,
    text_or_empty,
)
from orderlens.llm.joins import annotate_from_lookup
from orderlens.operators.ordered import place, with_running_columns, sum_before
from orderlens.operators.salting import salted_join, unique_column_name
from orderlens.sources.scratch import materialize

PLAN_COLUMNS = ("size", "source_size", "target", "taken", "copies")


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Annotate each document with the number of ``copies`` to include in a mix weighted by ``source``.

    A document's ``size`` is its word count. ``budget`` times the total word count is allocated to sources according to
    ``weights`` (``source, weight``). Each ``target`` is capped at ``max_epochs`` times the ``source_size``, and the
    excess is redistributed to the other sources by weight. Every document is included once per full epoch of its
    source. The remaining fractional epoch is sampled in a seeded order, so a source's ``taken`` words are within half
    a document of its target, regardless of partitioning.

    Null is treated as a regular source. A source with no positive weight or no words gets no copies. If the caps sum
    to less than the budget, the mix stays under budget. Null and empty texts have size 0. Duplicate rows are each
    counted, and are sampled together. Texts are never truncated, and a null id is sampled like any other. Output
    columns overwrite input columns of the same name, all others pass through, and empty input returns no rows.
    """
    plan = _build_mix_plan(docs, weights, budget, max_epochs, seed)
    return annotate_from_lookup(
        docs,
        _row_key(),
        plan,
        lambda match: {name: match[name] for name in PLAN_COLUMNS},
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return each row of ``docs``, unchanged, repeated by the number of copies that ``plan_mix`` assigns it."""
    copy_col = unique_column_name(docs, "copy")
    plan = _build_mix_plan(docs, weights, budget, max_epochs, seed).select(
        *_row_key(), "copies"
    )
    with_copies = annotate_from_lookup(
        docs, _row_key(), plan, lambda match: {copy_col: match["copies"].cast("int")}
    )
    return with_copies.withColumn(
        copy_col, F.explode(F.array_repeat(F.lit(0), F.col(copy_col)))
    ).drop(copy_col)


def build_cyclic_weights(
    docs: DataFrame, cycle: Sequence[float] = (1, 2, 3)
) -> DataFrame:
    """Build a weights table that repeats ``cycle`` over the sources in code point order, nulls last."""
    sources = materialize(
        docs.select("source", _source_key().alias("pool")).distinct(), "sources"
    )
    weight = F.lit([float(weight) for weight in cycle])[
        ((F.col("place") - 1) % len(cycle)).cast("int")
    ]
    return with_running_columns(sources, ["pool"], place=place()).select(
        "source", weight.alias("weight")
    )


def allocate_by_water_filling(
    sources: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Add a ``target`` column to a materialized table with one ``weight`` and ``source_size`` per source.

    The water level is the number of words per unit of weight. Each iteration clamps the sources that reach their cap
    at the current level and raises the level for the rest, until no further source reaches its cap.
    """
    weight = F.col("weight")
    cap = F.col("source_size") * float(max_epochs)
    level, prev_uncapped_count = 0.0, None
    while True:
        is_uncapped = weight * level < cap
        total_words, capped_words, uncapped_weight, uncapped_count = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_uncapped, 0.0).otherwise(cap)),
            F.sum(F.when(is_uncapped, weight)),
            F.count_if(is_uncapped),
        ).first()
        if not uncapped_weight or uncapped_count == prev_uncapped_count:
            return sources.withColumn("target", F.least(weight * level, cap))
        level = max(level, (budget * total_words - capped_words) / uncapped_weight)
        prev_uncapped_count = uncapped_count


def _build_mix_plan(
    docs: DataFrame, weights: DataFrame, budget: float, max_epochs: int, seed: int
) -> DataFrame:
    if budget < 0 or max_epochs < 1:
        raise ValueError(
            "the budget must not be negative, and max_epochs must be at least 1"
        )
    word_count = F.regexp_count(text_or_empty(), F.lit(f"[^{WHITESPACE}]+")).cast(
        "long"
    )
    doc_sizes = materialize(
        select_with_doc_key(docs, pool=_source_key(), size=word_count)
        .groupBy(*DOC_KEY_COLUMNS, "pool", "size")
        .agg(
            F.sum("size").alias("words"),
            F.xxhash64(F.lit(seed), *DOC_KEY_COLUMNS).alias("draw"),
        ),
        "sizes",
    )
    weights_by_source = weights.filter("weight > 0 AND NOT isnan(weight)").groupBy(
        _source_key().alias("pool")
    )
    sources = materialize(
        doc_sizes.groupBy("pool")
        .agg(F.sum("words").alias("source_size"), F.count("*").alias("documents"))
        .join(
            weights_by_source.agg(F.sum("weight").cast("double").alias("weight")),
            "pool",
            "left",
        )
        .fillna({"weight": 0.0}),
        "sources",
    )
    with_totals = with_running_columns(
        doc_sizes,
        ["draw", *DOC_KEY_COLUMNS],
        ["pool"],
        drawn_before=sum_before(F.col("words")),
    )

    full_epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    remaining_words = F.col("target") - full_epochs * F.col("source_size")
    in_partial_epoch = F.col("drawn_before") + F.col("words") / 2 < remaining_words
    return (
        salted_join(
            with_totals,
            allocate_by_water_filling(sources, budget, max_epochs),
            ["pool"],
            F.col("documents"),
        )
        .withColumn("copies", full_epochs + in_partial_epoch.cast("long"))
        .withColumn("taken", F.col("copies") * F.col("size"))
        .select(*_row_key(), *PLAN_COLUMNS)
    )


def _source_key() -> Column:
    """Return a non-null join key for ``source`` that sorts the null source last."""
    return F.coalesce(F.concat(F.lit("0"), F.col("source").cast("string")), F.lit("1"))


def _row_key() -> dict[str, Column]:
    return {**document_key(), "pool": _source_key()}
