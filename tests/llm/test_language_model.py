import math
import os
import tracemalloc
from collections import Counter
from contextlib import suppress
from dataclasses import replace
from pathlib import Path
from random import Random
from unittest.mock import patch
from urllib.parse import unquote, urlparse
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
import zstandard

from bankflow.llm.bit_predictors import (
    SEGMENT_BYTES,
    ByteCode,
    Predictions,
    iter_blocks,
    count_events,
    get_prediction_sizes,
    compute_predictions,
    sort_events,
)
from bankflow.llm.common_events import CommonEvents
from bankflow.llm.context_counts import ContextCounts
from bankflow.llm.context_mixing import TUNING_SAMPLE_DIVISOR, train_language_model
from bankflow.llm.queries import language_model_scores
from bankflow.llm.word_counts import UnigramModel
from tests.llm.corpus import (
    CLASHING_COLUMNS,
    collect_by_id,
    documents,
    prose,
    with_clashing_columns,
)
from tests.support import assert_rows_equal, sample_extract_path, read_extract_rows


def tokens(text):
    return [*(text or "").encode().lower().split(), None]


def score_documents(model, docs):
    return model.score(docs).select("doc_id", "score", "bits_per_byte")


def collect_counts(counts):
    rows = sorted(counts.table.collect())
    events = b"".join(row.events for row in rows)
    frequencies = b"".join(zstandard.decompress(row.times) for row in rows)
    return np.frombuffer(events, np.uint64), np.frombuffer(frequencies, np.int64)


def compute_unigram_scores(training, rows):
    counts = Counter(token for text in training for token in tokens(text))
    total = counts.total()
    for doc_id, text in rows:
        token_counts = [counts[token] for token in tokens(text)]
        score = math.fsum(
            math.log10((count + 0.1) / (total + 0.1 * (len(counts) + 1)))
            for count in token_counts
        )
        yield doc_id, len(token_counts), sum(map(bool, token_counts)), total, score


@pytest.fixture(scope="module")
def training(spark):
    rng = Random(12)
    texts = [prose(rng, 150) + f" {prose(rng, 12)}" * 2 for _ in range(400)]
    return with_clashing_columns(documents(spark, [*enumerate(texts), (None, None)]))


@pytest.fixture(scope="module")
def model(training):
    return train_language_model(training)


@pytest.mark.parametrize("common_words", [0, 2, 1000])
def test_unigram_scores_match_brute_force(spark, large, common_words):
    training = ["The the\tTHE é", "É a\vb c", None, "", "x" * 100, "a  b "]
    rows = [
        *enumerate(training),
        (None, "the unseen É"),
        (7, "a " * 1000),
        (7, "a " * 1000),
    ]
    model = UnigramModel(documents(spark, enumerate(training)), common_words)
    expected = [
        (row[0], *CLASHING_COLUMNS, *row[1:])
        for row in compute_unigram_scores(training, rows)
    ]
    assert_rows_equal(
        model.score(with_clashing_columns(documents(spark, rows))), expected
    )


def test_byte_code_is_complete():
    assert sum(0.5 ** ByteCode.for_counts(np.arange(256) ** 4).lengths) == 1


def test_heads_reads_eight_values_from_any_slot():
    values = np.arange(-20, 17, dtype=np.int8)
    heads = (
        Predictions(values, np.arange(len(values))[None])
        .heads(0)
        .view(np.int8)
        .reshape(-1, 8)
    )
    for slot, head in enumerate(heads):
        assert np.array_equal(head[: len(values) - slot], values[slot : slot + 8])


def test_next_byte_probabilities_sum_to_one(model):
    """The target byte must not leak into its prediction, even though weights and offsets adapt to earlier bytes."""
    text = prose(Random(13), 50)
    counts = collect_counts(model.counts)
    code = model.mixer.code

    def compute_bits(block):
        events = block.events()
        sizes = get_prediction_sizes(events, code)
        predictions = Predictions(
            compute_predictions(events.ravel(), *counts, code),
            np.cumsum(sizes).reshape(sizes.shape) - sizes,
        )
        return model.mixer.information(block, predictions)[0]

    (block,) = iter_blocks(pa.array([f"{text} {text}"]))
    prefix_bits = compute_bits(block._replace(sizes=block.sizes - 1))
    candidates = (
        block._replace(symbols=np.append(block.symbols[:-1], np.uint8(byte)))
        for byte in range(256)
    )
    assert sum(
        2 ** (prefix_bits - compute_bits(candidate)) for candidate in candidates
    ) == pytest.approx(1, abs=1e-3)
    (extended_block,) = iter_blocks(pa.array([f"{text} {text}?"]))
    assert (extended_block.contexts[:, :-1] == block.contexts).all() and (
        extended_block.repeat[:-1] == block.repeat
    ).all()


def test_each_context_has_separate_counts(spark):
    """Log-odds for seen and unseen three-byte contexts match a brute-force count across shards and task groups."""
    rng = Random(16)
    code = ByteCode.for_counts(np.arange(256) ** 4)
    texts = ["".join(rng.choices("abcdefghijkl", k=300)) for _ in range(40)]

    def iter_context_steps(text):
        stream = f"   {text}\n".encode()
        for position, byte in enumerate(stream[3:]):
            yield stream[position : position + 3], code.steps[
                byte, : code.lengths[byte]
            ].tolist()

    step_counts = Counter(
        (context, step)
        for text in texts[:10]
        for context, steps in iter_context_steps(text)
        for step in steps
    )

    def iter_expected_predictions(text):
        for context, steps in iter_context_steps(text):
            yield sum(
                step_counts[context, 0] + step_counts[context, 1] >= threshold
                for threshold in (1, 8, 64, 512)
            )
            for step in steps:
                yield round(
                    12
                    * math.log(
                        (step_counts[context, step | 1] + 0.3)
                        / (step_counts[context, step & ~1] + 0.3)
                    )
                )

    def extract_predictions(batch, block_predictions):
        rows = []
        for block, predictions in block_predictions:
            ends = predictions.slots[0] + code.lengths[block.symbols] + 1
            spans = np.split(
                np.stack([predictions.slots[0], ends], axis=1), np.cumsum(block.sizes)
            )
            for text_index, text_spans in zip(block.texts, spans):
                values = [
                    int(value)
                    for start, end in text_spans
                    for value in predictions.values[start:end]
                ]
                rows.append(
                    {
                        "doc_id": batch["row"][text_index]["doc_id"].as_py(),
                        "values": values,
                    }
                )
        return pa.Table.from_pylist(rows)

    counts = ContextCounts.of(documents(spark, enumerate(texts[:10])), lot_bytes=500)
    actual = counts.look_up(documents(spark, enumerate(texts)), code).apply(
        extract_predictions, "doc_id long, values array<long>"
    )
    assert counts.shards == 4
    assert dict(actual.collect()) == {
        doc_id: [*iter_expected_predictions(text)] for doc_id, text in enumerate(texts)
    }


@pytest.mark.parametrize("size", [0, 1, 2, 1024, 5000])
def test_sorts_events_differing_in_any_single_bit(size):
    rng = np.random.default_rng(size)
    bit_flipped_events = rng.integers(0, 2**64, (4, 1), np.uint64) ^ 1 << np.arange(
        64, dtype=np.uint64
    )
    events = rng.choice(bit_flipped_events.ravel(), size)
    sorted_events, indices = sort_events(events)
    assert sorted_events.tolist() == events[indices].tolist() == sorted(events.tolist())
    assert sorted(indices) == [*range(size)]


def test_counting_uses_less_memory_than_materializing_all_events():
    rng = Random(19)
    texts = pa.array([prose(rng, 400) for _ in range(50)] * 50)
    tracemalloc.start()
    try:
        list(count_events(texts))
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak < sum(block.events().nbytes for block in iter_blocks(texts))


def test_counts_stay_exact_around_uint8_boundary(spark):
    word_counts = {
        "a": 1,
        "b": 254,
        "c": 255,
        "d": 256,
        "e": 257,
        "f": 511,
        "é": 70_000,
    }
    texts = [
        *(f"{word} " * count + "end" for word, count in word_counts.items()),
        "",
        "\0\0\0",
    ]
    events = np.concatenate(
        [block.events().ravel() for block in iter_blocks(pa.array(texts))]
    )
    actual = collect_counts(
        ContextCounts.of(documents(spark, enumerate(texts)), lot_bytes=10_000)
    )
    assert all(map(np.array_equal, actual, np.unique(events, return_counts=True)))
    assert set(word_counts.values()) <= set(actual[1].tolist())


def test_log_odds_for_all_nodes_need_one_search_per_byte():
    """Query every byte against contexts in which zero, one, some or all byte values were observed."""
    rng = Random(18)
    code = ByteCode.for_counts(np.arange(256) ** 4)
    context_counts = [
        {byte: rng.randint(1, 30) for byte in rng.sample(range(256), size)}
        for size in (0, 1, 40, 256, 0)
    ]
    paths = [code.steps[byte, : code.lengths[byte]].tolist() for byte in range(256)]
    expected = []
    for counts in context_counts:
        step_counts = Counter(
            step for byte in Counter(counts).elements() for step in paths[byte]
        )
        for path in paths:
            expected.append(
                sum(sum(counts.values()) >= threshold for threshold in (1, 8, 64, 512))
            )
            expected += [
                round(
                    12
                    * math.log(
                        (step_counts[step | 1] + 0.3) / (step_counts[step & ~1] + 0.3)
                    )
                )
                for step in path
            ]
    rows = np.array(
        [
            (context << 8 | byte, byte_counts[byte])
            for context, byte_counts in enumerate(context_counts)
            for byte in sorted(byte_counts)
        ]
    )
    query_events = np.arange(len(context_counts) << 8, dtype=np.uint64)
    with patch("numpy.searchsorted", wraps=np.searchsorted) as search_spy:
        assert (
            compute_predictions(
                query_events, rows[:, 0].astype(np.uint64), rows[:, 1], code
            ).tolist()
            == expected
        )
    assert sum(len(call.args[1]) for call in search_spy.call_args_list) <= len(
        query_events
    )


def test_common_event_lookup_compares_all_bits():
    code = ByteCode.for_counts(np.arange(256))
    events = np.array([12345 << 40 | 7], np.uint64)
    frequencies = np.array([9])
    values = compute_predictions(events, events, frequencies, code)
    common = CommonEvents.of(events, frequencies, values, code)
    unseen_events = np.append(
        events ^ 1 << np.arange(64, dtype=np.uint64), np.uint64(0)
    )
    starts, missing = common.find(np.append(events, unseen_events))
    assert missing.tolist() == [*range(1, 66)]
    assert np.array_equal(common.values[starts[0] :][: len(values)], values)


def test_frequent_events_skip_shard_lookup(spark):
    code = ByteCode.for_counts(np.arange(256))
    text = prose(Random(17), 10)
    docs = documents(spark, [(doc_id, text) for doc_id in range(2000)])
    counts = ContextCounts.of(docs)
    (wave,) = counts.look_up(docs, code).waves
    response_size = sum(len(row.opinions) for row in wave.answers.collect())
    assert (
        response_size < get_prediction_sizes(collect_counts(counts)[0], code).sum() / 2
    )


def test_multi_wave_scores_match_local_scores_from_full_counts(training, model):
    """Compare with per-text scoring outside Spark, covering common, rare and unseen events with short and long codes."""
    docs = training.selectExpr("doc_id", "concat(text, ' Q~', doc_id) AS text")
    counts = collect_counts(model.counts)
    code = model.mixer.code
    actual = collect_by_id(
        score_documents(
            replace(model, counts=replace(model.counts, lot_bytes=10_000)), docs
        )
    )
    assert len(actual) == docs.count()
    for row in docs.collect()[::10]:
        (block,) = iter_blocks(pa.array([row.text or ""]))
        sizes = get_prediction_sizes(block.events(), code)
        slots = np.cumsum(sizes).reshape(sizes.shape) - sizes
        (bits,) = model.mixer.information(
            block,
            Predictions(
                compute_predictions(block.events().ravel(), *counts, code), slots
            ),
        )
        assert actual[row.doc_id].score == pytest.approx(
            -bits * math.log10(2), rel=1e-7
        )


def test_peak_shuffle_disk_usage_is_under_half_of_total_written(spark, training, model):
    def list_shuffle_files():
        files = []
        for folder in os.environ["SPARK_LOCAL_DIRS"].split(","):
            for path in Path(folder).glob("*/shuffle_*.data"):
                with suppress(FileNotFoundError):
                    files.append((path.name, path.stat().st_size))
        return pa.table({"files": pa.array([files], pa.map_(pa.string(), pa.int64()))})

    schema = "files map<string,long>"
    existing_files = (
        spark.range(1)
        .mapInArrow(lambda _: iter(list_shuffle_files().to_batches()), schema)
        .first()
        .files
    )
    batches = replace(model.counts, lot_bytes=10_000).look_up(
        training, model.mixer.code
    )
    snapshots = [
        row.files
        for row in batches.apply(lambda *_: list_shuffle_files(), schema).collect()
    ]
    written_sizes = {
        name: size
        for files in snapshots
        for name, size in files.items()
        if name not in existing_files
    }
    assert (
        max(sum(written_sizes.get(name, 0) for name in files) for files in snapshots)
        < sum(written_sizes.values()) / 2
    )


def test_multi_wave_training_leaves_one_table_with_all_counts(training, model):
    scratch_dir = Path(
        unquote(urlparse(model.counts.table.inputFiles()[0]).path)
    ).parents[1]
    existing_tables = set(scratch_dir.glob("contexts-*"))
    retrained = train_language_model(training, lot_bytes=15_000)
    assert all(
        map(
            np.array_equal,
            collect_counts(retrained.counts),
            collect_counts(model.counts),
        )
    )
    assert len(set(scratch_dir.glob("contexts-*")) - existing_tables) == 1


def test_counts_and_byte_code_include_tuning_sample(training, model):
    assert not training.filter(
        f"xxhash64(text) % {TUNING_SAMPLE_DIVISOR} = 0"
    ).isEmpty()
    blocks = [*iter_blocks(pa.array([row.text or "" for row in training.collect()]))]
    events = np.concatenate([block.events().ravel() for block in blocks])
    assert all(
        map(
            np.array_equal,
            collect_counts(model.counts),
            np.unique(events, return_counts=True),
        )
    )
    code = ByteCode.for_counts(
        sum(np.bincount(block.symbols, minlength=256) for block in blocks)
    )
    assert np.array_equal(model.mixer.code.steps, code.steps)


def test_in_distribution_and_repeated_text_needs_fewer_bits_per_byte(spark, model):
    text = prose(Random(14), 300)
    actual = collect_by_id(
        score_documents(
            model, documents(spark, enumerate([f"{text} " * 5, text, text[::-1]]))
        )
    )
    assert (
        actual[0].bits_per_byte
        < 0.6 * actual[1].bits_per_byte
        < 0.6 * 2.2
        < 0.6 * actual[2].bits_per_byte
    )


def test_edge_case_rows_are_scored_independently_without_truncation(spark, model):
    long_text = prose(Random(15), SEGMENT_BYTES // 4)
    rows = [
        (0, None),
        (1, ""),
        (2, "Ka  LO\n"),
        (3, long_text),
        (4, long_text + " ka"),
        (None, "ka lo"),
        (None, "ka lo"),
    ]
    scored = score_documents(model, with_clashing_columns(documents(spark, rows)))
    actual = collect_by_id(scored)
    assert scored.count() == len(rows)
    assert (
        actual[4].score
        < actual[3].score
        < actual[2].score
        == actual[None].score
        < 0
        > actual[0].score
        == actual[1].score
    )


def test_model_is_independent_of_partitioning(training, model):
    retrained = train_language_model(training.repartition(5), lot_bytes=30_000)
    assert retrained.counts.shards > model.counts.shards
    assert all(
        map(
            np.array_equal,
            collect_counts(retrained.counts),
            collect_counts(model.counts),
        )
    )
    assert np.allclose(retrained.mixer.weights, model.mixer.weights, atol=1e-2)


def test_handles_empty_input(spark):
    empty_df = documents(spark, [])
    untrained = train_language_model(empty_df)
    assert score_documents(
        untrained, documents(spark, [(1, "abc")])
    ).first().bits_per_byte == pytest.approx(8)
    assert (
        UnigramModel(empty_df).score(empty_df).isEmpty()
        and score_documents(untrained, empty_df).isEmpty()
    )
    assert_rows_equal(
        UnigramModel(empty_df).score(documents(spark, [(1, "a")])),
        compute_unigram_scores([], [(1, "a")]),
    )


def test_query_returns_exact_counts_and_beats_baseline_on_held_out_text(spark):
    folder = sample_extract_path("sf0.01")
    rows = read_extract_rows(folder, "documents", "doc_id", "text")
    training = [text for doc_id, text in rows if crc32(b"%d" % doc_id) % 10]
    scored = language_model_scores(spark, folder)
    assert_rows_equal(
        scored.drop("held_out", "score", "bits_per_byte"),
        compute_unigram_scores(training, rows),
    )
    score, base_score = (
        scored.filter("held_out").groupBy().sum("score", "base_score").first()
    )
    assert base_score < score < 0
