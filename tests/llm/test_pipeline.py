"""End-to-end pipeline tests on a corpus with one synthetic case per stage."""

from __future__ import annotations

from random import Random

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from bidloom.llm.queries import PACKING_TOKENIZER
from bidloom.storage.scratch import materialize
from tests.builders import make_df
from tests.compare import assert_rows
from tests.llm.corpora import (
    documents,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
    get_tokenizer_path,
)


def write_data_dir(spark, path, rows, labels=()):
    docs = documents(spark, rows).withColumn("n_chars", F.length("text").cast("long"))
    docs.write.parquet(f"{path}/documents.parquet")
    make_df(spark, "doc_id long, toxic int", labels).write.parquet(
        f"{path}/labels.parquet"
    )
    benchmark = make_df(
        spark, "item_id long, text string", [(1, generate_text(77, 30))]
    )
    benchmark.write.parquet(f"{path}/benchmark.parquet")
    return str(path)


def test_each_stage_changes_only_its_target_rows(spark, tmp_path):
    injected_rows = [
        (1, "Shut up, you stup1d m0ron."),
        (2, generate_text(2, 200)),
        (3, replace_random_words(generate_text(2, 200), 2, 0)),
        (4, f"{generate_text(4, 900)} {generate_text(77, 30)}"),
        (5, "Write to jo [at] example [dot] org."),
    ]
    input_dir = write_data_dir(
        spark, tmp_path, [*injected_rows, *make_edge_case_rows()]
    )
    docs = spark.read.parquet(f"{input_dir}/documents.parquet")
    input_dtypes, expected = docs.dtypes, [*injected_rows, *make_edge_case_rows()]
    stage_changes = [
        ([injected_rows[0]], []),
        ([injected_rows[2], (9006, generate_text(9006, 60))], []),
        ([injected_rows[3]], []),
        ([injected_rows[4]], [(5, "Write to <EMAIL>.")]),
    ]
    for (name, stage), (removed_rows, added_rows) in zip(
        corpus_pipeline.STAGES, stage_changes
    ):
        docs = materialize(stage(spark, docs, input_dir), name)
        for row in removed_rows:
            expected.remove(row)
        expected += added_rows
        assert docs.dtypes == input_dtypes
        expected_with_lengths = [
            (doc_id, text, None if text is None else len(text))
            for doc_id, text in expected
        ]
        assert_rows(docs.select("doc_id", "text", "n_chars"), expected_with_lengths)
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, input_dir)
    first_pieces = pieces.filter("start = 0 AND crc32(ids) = ids_crc32").select(
        "doc_id"
    )
    assert_rows(first_pieces, [(doc_id,) for doc_id, _ in expected])


def test_run_with_labels_packs_only_documents_passing_all_stages(spark, tmp_path):
    rng = Random(0)
    slurs = ["grobnik", "flarg", "snerkö"]
    texts = [
        " ".join([generate_text(100 + n, 80), *rng.choices(slurs, k=3 * (n % 5 == 0))])
        for n in range(400)
    ]
    rows = list(enumerate(texts))
    injected_rows = [
        (401, texts[1]),
        (402, f"{generate_text(4, 90)} {generate_text(77, 30)}"),
        (403, "Ask jo@example.org today."),
    ]
    input_dir = write_data_dir(
        spark,
        tmp_path,
        rows + injected_rows,
        [(n, int(n % 5 == 0)) for n in range(300)],
    )
    tokenizer = Tokenizer.from_file(get_tokenizer_path(PACKING_TOKENIZER))
    expected_docs = [*[row for row in rows if row[0] % 5], (403, "Ask <EMAIL> today.")]
    pieces = corpus_pipeline.run(spark, input_dir).collect()
    assert_rows(
        [(piece.doc_id, np.frombuffer(piece.ids, "<u4").tolist()) for piece in pieces],
        [
            (doc_id, [*tokenizer.encode(text, add_special_tokens=False).ids, 1])
            for doc_id, text in expected_docs
        ],
    )


def test_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_data_dir(spark, tmp_path, [])).isEmpty()
