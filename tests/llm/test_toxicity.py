from random import Random

import pytest

from bankflow.llm.queries import toxicity_scores
from bankflow.llm.toxicity import drop_toxic, train_toxicity_model
from tests.llm.corpus import CLASHING_COLUMNS, documents, prose, with_clashing_columns
from tests.support import (
    assert_rows_equal,
    create_df,
    physical_plan,
    sample_extract_path,
    read_extract_rows,
)

# Nonsense words used in place of real insults.
INSULTS = "blorp snerk grib fwump zazzle".split()


def insulting(chance, words):
    return " ".join(
        f"{prose(chance, 24)} {chance.choice(INSULTS)}" for _ in range(words // 25)
    )


def labels(spark, rows):
    return create_df(spark, rows, "doc_id long, toxic int")


def score_texts(spark, model, texts):
    scored_df = documents(spark, enumerate(texts)).select("doc_id", model.score("text"))
    return [score for _, score in sorted(scored_df.collect())]


@pytest.fixture(scope="module")
def examples(spark):
    rng = Random(7)
    rows = [
        (n, (prose if n % 5 else insulting)(rng, rng.randint(60, 400)))
        for n in range(500)
    ]
    label_rows = [(n, int(n % 5 == 0)) for n in range(502)] + [
        (None, 1),
        (3, None),
        (0, 0),
        (1, 0),
    ]
    return with_clashing_columns(
        documents(spark, [*rows, rows[0], (501, None), (None, "x")])
    ), labels(spark, label_rows)


@pytest.fixture(scope="module")
def model(examples):
    return train_toxicity_model(*examples)


def test_classifies_unseen_texts(spark, model):
    rng = Random(8)
    non_toxic_texts = [
        None,
        "",
        "?",
        prose(rng, 200_000),
        *(prose(rng, 200) for _ in range(50)),
    ]
    assert max(score_texts(spark, model, non_toxic_texts)) < 0.5
    uppercase_text = insulting(rng, 100).upper().replace(" ", "!! ")
    assert (
        min(
            score_texts(
                spark,
                model,
                [uppercase_text, *(insulting(rng, 200) for _ in range(50))],
            )
        )
        > 0.5
    )


def test_detects_toxic_passage_at_end_of_long_text(spark, model):
    rng = Random(9)
    assert (
        score_texts(spark, model, [f"{prose(rng, 50_000)} {insulting(rng, 300)}"])[0]
        > 0.5
    )


def test_model_does_not_depend_on_partitioning(examples, model):
    retrained = train_toxicity_model(*(df.repartition(5) for df in examples))
    assert (
        retrained.dictionaries == model.dictionaries
        and (retrained.coefficients == model.coefficients).all()
    )


def test_drop_toxic_preserves_columns_and_duplicates_without_shuffle(spark, model):
    rows = [
        (1, "ka lo"),
        (1, "ka lo"),
        (None, None),
        (None, insulting(Random(10), 100)),
    ]
    filtered_df = drop_toxic(with_clashing_columns(documents(spark, rows)), model)
    assert_rows_equal(filtered_df, [(*row, *CLASHING_COLUMNS) for row in rows[:3]])
    assert (
        "Exchange" not in physical_plan(filtered_df)
        and drop_toxic(documents(spark, []), model).isEmpty()
    )


@pytest.mark.parametrize("known", [[], [(0, 0), (1, 0)]])
def test_predicts_non_toxic_when_trained_without_positive_labels(
    spark, examples, known
):
    model = train_toxicity_model(examples[0], labels(spark, known))
    assert all(
        0 <= score < 0.5
        for score in score_texts(spark, model, [None, insulting(Random(11), 100)])
    )


def test_toxicity_scores_meets_held_out_recall_and_precision_thresholds(spark):
    extract_path = sample_extract_path("sf0.1")
    true_labels = dict(read_extract_rows(extract_path, "labels", "doc_id", "toxic"))
    held_out = toxicity_scores(spark, extract_path).filter("held_out").collect()
    outcomes = [
        (true_labels[row.doc_id], row.predicted)
        for row in held_out
        if row.doc_id in true_labels
    ]
    true_pos, false_neg, false_pos = (
        outcomes.count(outcome) for outcome in ((1, 1), (1, 0), (0, 1))
    )
    assert (
        true_pos / (true_pos + false_neg) > 0.88
        and true_pos / (true_pos + false_pos) > 0.93
    )
