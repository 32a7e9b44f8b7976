import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ludolake.llm import queries
from ludolake.llm.toxicity import fit_toxicity
from ludolake.llm.toxicity_features import FEATURES, FOLDS, Lexicon
from tests.llm import brute_toxicity
from tests.llm.samples import (
    DOCUMENT_SCHEMA,
    by_id,
    generate_text,
    perturb_text,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id long, toxic int"
# Insults made up for the tests.
INSULTS = ("grobnik", "snarfle", "blorpish")


def abusive(seed: int) -> str:
    rng = random.Random(seed)
    words = generate_text(seed, 60, vocabulary=400).split()
    for _ in range(3):
        words.insert(rng.randrange(60), rng.choice(INSULTS))
    return " ".join(words)


@pytest.fixture(scope="module")
def model(table):
    texts = [
        abusive(seed) if seed % 5 == 0 else generate_text(seed, 60, vocabulary=400)
        for seed in range(400)
    ]
    near_duplicates = [
        perturb_text(abusive(0) + " with harmless trimmings here", 1, seed)
        for seed in range(100)
    ]
    labels = [(doc_id, int(doc_id % 5 == 0 or doc_id >= 400)) for doc_id in range(500)]
    edge_case_labels = [
        (0, 0),
        (0, 1),
        (1, None),
        (2, 7),
        (None, 1),
        (777, 1),
        (500, 0),
    ]
    docs_df = table(
        DOCUMENT_SCHEMA, *enumerate([*texts, *near_duplicates, None]), (3, texts[3])
    )
    return fit_toxicity(
        with_conflicting_columns(docs_df),
        with_conflicting_columns(table(LABEL_SCHEMA, *labels, *edge_case_labels)),
    )


def test_held_out_precision_recall_and_brier_score_meet_thresholds(spark, data_dir):
    corpus_dir = str(data_dir / "sf0.1")
    rows = (
        queries.toxicity_scores(spark, corpus_dir)
        .join(queries.read_table(spark, corpus_dir, "labels"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    held_out = [
        (row.score, row.predicted, row.toxic, row.quality)
        for row in rows
        if row.held_out
    ]
    score, predicted, toxic, quality = np.array(held_out).T
    assert toxic[predicted == 1].mean() > 0.95
    # Measure recall on prose only: some low-quality documents are labelled toxic but no longer contain abusive words.
    assert predicted[(toxic == 1) & (quality == 1)].mean() > 0.95
    assert ((score - toxic) ** 2).mean() < 0.01


def test_held_out_labels_do_not_change_any_score(spark, corpus):
    docs_df, labels_df = (
        queries.read_table(spark, corpus, name) for name in ("documents", "labels")
    )
    flipped_df = labels_df.withColumn(
        "toxic",
        F.when(queries.is_held_out(), 1 - F.col("toxic")).otherwise(F.col("toxic")),
    )
    original_scores, flipped_scores = (
        by_id(queries.classify_toxicity(docs_df, docs_df, df), "score")
        for df in (labels_df, flipped_df)
    )
    assert original_scores == flipped_scores


def test_lexicon_learns_insults_but_not_benign_words_from_near_duplicates(model):
    tiers = dict(zip(model.lexicon.terms.to_pylist(), model.lexicon.tiers[FOLDS]))
    assert {
        term for term, tier in tiers.items() if tier == 2 and " " not in term
    } == set(INSULTS)


def test_features_and_scores_match_brute_force(model, table):
    rng = random.Random(6)
    trigger_tokens = [
        *INSULTS,
        "grobniks",
        "SNARFLE!",
        "bl0rp1sh",
        "s.n.a.r.f.l.e",
        "idiot,",
        "foool",
        "You",
        "«toi»",
        "?!",
    ]
    words = generate_text(7, 120, vocabulary=400).split()
    texts = [
        "",
        *(
            " ".join(
                rng.choices(words + trigger_tokens[n % 14 :], k=rng.randint(1, 150))
            )
            for n in range(120)
        ),
    ]
    tiers = brute_toxicity.get_term_tiers(model)
    actual_features = model.lexicon.features(
        pa.array(texts), np.full(len(texts), FOLDS)
    )
    np.testing.assert_allclose(
        actual_features, [brute_toxicity.features(text, tiers) for text in texts]
    )
    scores = [
        row.score
        for row in sorted(
            model.score(table(DOCUMENT_SCHEMA, *enumerate(texts))).collect()
        )
    ]
    assert scores == pytest.approx(
        [brute_toxicity.score(text, model) for text in texts]
    )
    assert min(scores) < 0.1 < 0.9 < max(scores)


def test_handles_edge_case_documents(model, table):
    clean_text = generate_text(1000, 60)
    rows = [
        (1, None),
        (2, ""),
        (3, clean_text),
        (3, clean_text),
        (4, abusive(1001)),
        (5, f"{clean_text} GR0BN1K, sn@rfle b.l.o.r.p.i.s.h!"),
        (6, f"{generate_text(1002, 200_000)} {abusive(1003)}"),
        (7, generate_text(1002, 200_000)),
        (None, clean_text),
    ]
    scored_rows = model.score(
        with_conflicting_columns(table(DOCUMENT_SCHEMA, *rows))
    ).collect()
    assert sorted(row.doc_id for row in scored_rows if row.score > 0.7) == [4, 5, 6]
    assert sorted(row.doc_id for row in scored_rows if 0 <= row.score < 0.1) == [
        1,
        2,
        3,
        3,
        7,
    ]
    assert model.score(table(DOCUMENT_SCHEMA)).collect() == []
    assert model.score(table(DOCUMENT_SCHEMA, (1, None))).count() == 1


@pytest.mark.parametrize("labels, score", [([], 0.0), ([(1, 0)], 0.0), ([(1, 1)], 1.0)])
def test_falls_back_to_base_rate_when_a_class_is_missing(table, labels, score):
    docs_df = table(DOCUMENT_SCHEMA, (1, "some words"), (2, None))
    assert by_id(
        fit_toxicity(docs_df, table(LABEL_SCHEMA, *labels)).score(docs_df), "score"
    ) == {1: (score,), 2: (score,)}


def test_style_features():
    lexicon = Lexicon(pa.array([], pa.string()), np.zeros((FOLDS + 1, 0), np.int8))
    texts = pa.array(
        ["you ARE an 1d1ot!!", "idiot one two three four five six you", "fool"]
    )
    targeted, distant_pronoun, no_pronoun = (
        dict(zip(FEATURES, row)) for row in lexicon.features(texts, np.full(3, FOLDS))
    )
    feature_names = (
        "seed_density",
        "second_person_rate",
        "second_person_proximity",
        "capital_rate",
        "obfuscation_rate",
    )
    assert [targeted[name] for name in feature_names] == [0.25] * 5
    assert targeted["punctuation_rate"] == targeted["exclamation_rate"] == 0.5
    assert (
        distant_pronoun["second_person_proximity"]
        == no_pronoun["second_person_proximity"]
        == 0
    )
