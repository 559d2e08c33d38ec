"""Small test corpora. All text is synthetic."""

import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

MAX_INT64 = 2**63 - 1
DOCUMENT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
)
# Column names that the operators use internally, plus one that requires quoting.
INTERNAL_COLUMN_NAMES = "doc variant fact key_doc Node line rank content pool copy match bucket task weight a.b".split()


def random_text(seed, word_count):
    rng = random.Random(seed)
    syllables = "ka lo mi ne ru sa té vo wi zü Bar Den".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(word_count)
    )


def edge_case_documents(long_words=30_000):
    """Return documents with nulls in every column, blank, non-ASCII and very long text, ties, and duplicate rows and ids."""
    shared_passage = random_text("shared", 40)
    return [
        (1, None, "a"),
        (2, "", "a"),
        (3, " \t\n\x0b\x0c\r", None),
        (4, f"{shared_passage}\n{random_text(4, 30)}", "b"),
        (4, f"{shared_passage}\n{random_text(4, 30)}", "b"),
        (5, f"{shared_passage}\n{random_text(4, 30)}", "c"),
        (6, random_text("one", 50), "c"),
        (6, random_text("other", 50), "c"),
        (None, f"{random_text('nameless', 20)}\n{shared_passage}", "a"),
        (None, None, None),
        (-7, "ÉCOLE école 世界 🙂 a b \x00 J̌ <|endoftext|> it's", "é"),
        (2**40, f"{random_text('long', long_words)}\n{shared_passage}", "b"),
    ]


def frame(spark, documents, num_partitions=3):
    return spark.createDataFrame(table(documents)).repartition(num_partitions)


def table(documents):
    return pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in documents], DOCUMENT_SCHEMA
    )


def read_documents(data_dir):
    arrow_table = pq.read_table(
        f"{data_dir}/documents.parquet", columns=DOCUMENT_SCHEMA.names
    )
    return [tuple(row.values()) for row in arrow_table.to_pylist()]


def with_extra_columns(df, *extra_names):
    """Add literal columns, each containing its own name, to test for column name collisions."""
    return df.selectExpr(
        "*",
        *(f"'{name}' AS `{name}`" for name in [*INTERNAL_COLUMN_NAMES, *extra_names]),
    )


def count_by_columns(result_df, *columns):
    """Count rows by ``columns``, asserting that any internal-name columns from ``with_extra_columns`` are unchanged."""
    rows = result_df.collect()
    assert len({name.lower() for name in result_df.columns}) == len(result_df.columns)
    if "a.b" in result_df.columns:
        assert all(row[name] == name for row in rows for name in INTERNAL_COLUMN_NAMES)
    return Counter(tuple(row[name] for name in columns) for row in rows)


def rank(doc_id):
    return MAX_INT64 if doc_id is None else doc_id


def components(node_count, has_edge):
    """Return the connected component of each node in ``range(node_count)``, given the ``has_edge`` predicate."""
    component_by_node = [{node} for node in range(node_count)]
    for src in range(node_count):
        for dst in range(src):
            if component_by_node[src] is not component_by_node[dst] and has_edge(
                src, dst
            ):
                merged = component_by_node[src] | component_by_node[dst]
                for node in merged:
                    component_by_node[node] = merged
    return component_by_node
