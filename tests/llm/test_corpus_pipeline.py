from random import Random

import pytest
from pyspark.sql.types import StructType

import corpus_pipeline
from bankflow.llm.steps import checkpoint
from tests.llm.corpus import replace_random_words, prose, with_clashing_columns
from tests.llm.test_toxicity import insulting
from tests.support import add_parquet_file

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, toxic int",
    "benchmark": "item_id long, text string",
}
TOXIC_IDS = set(range(0, 300, 5))
DROPPED_IDS_BY_STAGE = {
    "toxicity": TOXIC_IDS,
    "exact_dedup": {300, 304},
    "near_dedup": {301},
    "decontamination": {302},
    "mixing": {303},
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    rng = Random(23)
    root = tmp_path_factory.mktemp("corpus")
    benchmark_item = prose(rng, 40)
    texts = [
        (insulting if doc_id in TOXIC_IDS else prose)(rng, 150) for doc_id in range(300)
    ]
    texts += [
        texts[1],
        replace_random_words(rng, texts[2], 1),
        f"{prose(rng, 90)} {benchmark_item}",
        None,
        "",
        prose(rng, 30_000),
    ]
    rows = [
        (doc_id, text, None, None, len(text or "")) for doc_id, text in enumerate(texts)
    ]
    tables = {
        "documents": [*rows, rows[3], (None, prose(rng, 50), None, None, None)],
        "labels": [(doc_id, int(doc_id in TOXIC_IDS)) for doc_id in range(250)],
        "benchmark": [(0, benchmark_item)],
    }
    for name, table in tables.items():
        add_parquet_file(
            root / f"{name}.parquet", table, StructType.fromDDL(SCHEMAS[name])
        )
    return str(root)


def test_each_stage_drops_only_expected_documents(spark, folder):
    docs = with_clashing_columns(spark.read.parquet(f"{folder}/documents.parquet"))
    columns = docs.columns
    expected_ids = {*range(306), None}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = checkpoint(stage(spark, docs, folder), name)
        expected_ids -= DROPPED_IDS_BY_STAGE[name]
        assert {row.doc_id for row in docs.select("doc_id").collect()} == expected_ids
    assert docs.filter("epoch = 1").count() == len(expected_ids)


def test_empty_corpus_produces_empty_mix(spark, tmp_path):
    for name, schema in SCHEMAS.items():
        add_parquet_file(tmp_path / f"{name}.parquet", [], StructType.fromDDL(schema))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
