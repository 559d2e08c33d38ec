"""Binary search among constants, inside generated code."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

MAX_BOUNDARIES = 65_535
JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC"}


class RangeBoundaries:
    """A few rows in ascending order, fetched once to become constants of later plans.

    They travel as JSON, which is one call into the JVM for a whole array of any column types.
    """

    def __init__(self, rows: DataFrame):
        texts = rows.select(F.to_json(F.struct("*"), JSON_OPTIONS).alias("text"))
        # Sorted as they will be read back, in case JSON alters a value, as it does with malformed text.
        ascending = texts.orderBy(F.from_json("text", rows.schema, JSON_OPTIONS))
        self._texts = [row[0] for row in ascending.take(MAX_BOUNDARIES + 1)]
        self._schema = rows.schema
        if len(self._texts) > MAX_BOUNDARIES:
            raise ValueError(f"more than {MAX_BOUNDARIES} limits")

    def __len__(self) -> int:
        return len(self._texts)

    def array(self) -> Column:
        """The limits as an array of structs."""
        return self._constant(self._texts)

    def with_bucket(
        self, rows: DataFrame, name: str, columns: Sequence[str]
    ) -> DataFrame:
        """Add a column ``name``: how many of the limits are at or below the row's ``columns``.

        Each halving is a projection of its own, since a higher-order function would be interpreted row by row.
        It looks at one level of the search tree, and appends one binary digit to the answer.
        """
        path = F.col(name)
        rows = rows.withColumn(name, F.lit(0))
        for height in reversed(range(len(self._texts).bit_length())):
            level = self._constant(self._texts[2**height - 1 :: 2 ** (height + 1)])
            rows = rows.withColumn(
                name,
                path * 2
                + F.when(F.get(level, path) <= F.struct(*columns), 1).otherwise(0),
            )
        # A filter that was pushed through the steps would double in size at each. None passes a generator.
        return rows.withColumn(name, F.explode(F.array(path)))

    def _constant(self, texts: Sequence[str]) -> Column:
        return F.from_json(
            F.lit(f"[{','.join(texts)}]"), ArrayType(self._schema), JSON_OPTIONS
        )
