from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.corpora import (
    edge_case_documents,
    random_text,
    table,
    count_by_columns,
    with_extra_columns,
)
from tests.llm.test_tokens import expected_chunks
from tests.llm.test_toxicity import EXAMPLES, INSULT, LABELS

BOILERPLATE_LINE = "This notice is shared by two documents"


def write_corpus(data_dir, documents, labels):
    pq.write_table(table(documents), data_dir / "documents.parquet")
    schema = pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()})
    pq.write_table(
        pa.table(list(zip(*labels)) or [[], []], schema=schema),
        data_dir / "labels.parquet",
    )
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    injected_duplicates = [
        (60, f"{random_text(60, 80)}\n{BOILERPLATE_LINE}", "a"),
        (61, f"{BOILERPLATE_LINE}\n{random_text(61, 80)}", "a"),
        (62, random_text(62, 2000), "c"),
        (63, random_text(62, 2001), "c"),
    ]
    documents = edge_case_documents(long_words=3000) + EXAMPLES + injected_duplicates
    data_dir = write_corpus(tmp_path, documents, LABELS)
    docs = input_df = with_extra_columns(
        spark.read.parquet(f"{data_dir}/documents.parquet")
    )
    outputs = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, data_dir).write.parquet(f"{data_dir}/{name}")
        docs = spark.read.parquet(f"{data_dir}/{name}")
        assert docs.dtypes == input_df.dtypes
        outputs[name] = count_by_columns(docs, "doc_id", "text", "source")

    assert outputs["toxicity"] == Counter(
        row for row in documents if INSULT not in (row[1] or "")
    )
    assert outputs["line_dedup"].total() == outputs["toxicity"].total()
    assert [
        row[0] for row in outputs["line_dedup"] if BOILERPLATE_LINE in (row[1] or "")
    ] == [60]
    assert [row[0] for row in outputs["simhash_near_dedup"] if row[0] in (62, 63)] == [
        62
    ]
    assert set(outputs["simhash_near_dedup"].values()) == {1}
    assert (
        set(outputs["mixing"]) < set(outputs["simhash_near_dedup"])
        and max(outputs["mixing"].values()) == 3
    )

    packed = corpus_pipeline.run(spark, data_dir).collect()
    chunks = Counter(
        (row.doc_id, row.start, row.length, row.doc_tokens, bytes(row.tokens))
        for row in packed
    )
    assert chunks == Counter(expected_chunks(list(outputs["mixing"].elements()), 4096))


def test_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [], [])).collect() == []
