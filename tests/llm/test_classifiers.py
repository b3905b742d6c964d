"""Classifier tests. All junk text, insults and obfuscations are synthetic test data."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col, when

from firmscore.llm import pooling, queries
from firmscore.llm.factorisation import FactorisationMachine, SparseRows
from firmscore.llm.quality import QualityClassifier
from firmscore.llm.rows import read_table
from firmscore.llm.string_kernel import DECAY, kernel
from firmscore.llm.terms import SplitTermMatcher, extract_terms
from firmscore.llm.toxicity import ToxicityClassifier
from firmscore.llm.training import sample_labelled_documents
from firmscore.operators.frames import create_literal_df
from firmscore.sources.workspace import ScratchFolder
from tests.llm.support import (
    make_documents_df,
    random_prose,
    with_duplicate_and_null_ids,
)
from tests.support import assert_same_rows

INSULTS = ["idiot", "moron", "stupid", "worthless"]


def make_labels_df(spark, labels):
    return create_literal_df(spark, enumerate(labels), "doc_id long, label int")


def score_texts(spark, classifier, texts) -> list[float]:
    scored_df = classifier.apply(
        with_duplicate_and_null_ids(make_documents_df(spark, texts))
    ).select("doc_id", "score")
    rows = scored_df.collect()
    assert len(rows) == 3 * len(texts) and all(0 <= row.score <= 1 for row in rows)
    return [dict(rows)[doc_id] for doc_id in range(len(texts))]


def test_linear_time_score_matches_pairwise_sum():
    rng = np.random.default_rng(1)
    parameters = rng.normal(0, 0.4, (9, 4))
    values = rng.random(5)
    features = np.array([0, 3, 4, 7, 8])
    margin = 0.2 + parameters[features, 0] @ values
    for i, j in combinations(range(5), 2):
        vectors = parameters[features[[i, j]], 1:]
        margin += vectors[0] @ vectors[1] * values[i] * values[j]
    rows = SparseRows(features, values, np.array([0, 5]))
    expected = 1 / (1 + np.exp(-np.array([0.2, margin])))
    assert np.allclose(
        FactorisationMachine(0.2, parameters).probabilities(rows), expected
    )


def test_factorisation_machine_learns_xor():
    rows = SparseRows(np.array([0, 2, 0, 3, 1, 2, 1, 3]), np.ones(8), np.full(4, 2))
    labels = np.array([0, 1, 1, 0])
    model = FactorisationMachine.fit(rows, labels, 4)
    assert np.allclose(model.probabilities(rows), labels, atol=0.1)


def test_quality_classifier_learns_labels_and_scores_full_text(spark):
    rng = random.Random(2)
    texts = [random_prose(rng, rng.randint(2, 40)) for _ in range(120)]
    texts[::4] = [text.upper().replace(" ", "$$ ") for text in texts[::4]]
    docs_df = with_duplicate_and_null_ids(
        make_documents_df(spark, texts + [None, "unlabelled"])
    )
    labels_df = make_labels_df(spark, [0, 1, 1, 1] * 30 + [0, None, 1])
    classifier = QualityClassifier.fit(docs_df, labels_df, metadata=[col("lang")])
    good_text = random_prose(rng, 30)
    scores = score_texts(
        spark, classifier, [good_text, good_text + texts[0] * 3000, None, ""]
    )
    assert scores[0] > 0.9 and scores[1] < 0.3 and scores[2] == scores[3]


def test_kernel_matches_brute_force_reference():
    def get_subsequence_weights(text: str) -> Counter:
        weights, padded = Counter(), f"^{text}$"
        for i, j, k in combinations(range(len(padded)), 3):
            weights[padded[i], padded[j], padded[k]] += DECAY ** (k - i + 1)
        return weights

    strings = ["a", "idiot", "idiiot", "banana", "ananas", "straße", "дурак"]
    vectors = list(map(get_subsequence_weights, strings))
    gram = np.array(
        [[sum(a[key] * b[key] for key in a) for b in vectors] for a in vectors]
    )
    norms = np.sqrt(np.diag(gram))
    assert np.allclose(
        kernel(strings, strings), gram / np.outer(norms, norms), atol=1e-5
    )


def test_extract_terms_removes_obfuscation_and_chunks_long_words():
    texts = ["I.d-i*o_t! 42 x", "y z - z ok", "", "abcdefghij" + "k" * 10 + "lmn"]
    terms, term_ids, text_indices = extract_terms(pa.array(texts))
    actual = [
        set(terms.take(term_ids[text_indices == n]).to_pylist()) for n in range(4)
    ]
    chunks = {"abcdefghij" + "k" * 10, "k" * 10 + "lmn"}
    assert actual == [{"idiot", "x"}, {"yzz", "ok"}, set(), chunks]


@pytest.mark.parametrize(
    ("texts", "closed"),
    [
        (["é", "an id iot!"], [("idiot", 1)]),
        (["Id. - io\nt", "ду рак"], [("idiot", 0), ("дурак", 1)]),
        (["an id", "iot device"], []),
        (["solid iot", "id iota"], []),
        (["it is worth less", "wor thless"], [("worthless", 1)]),
        (["", "42"], []),
    ],
)
def test_split_terms_match_only_whole_words_in_one_text_unless_all_are_ordinary(
    texts, closed
):
    matcher = SplitTermMatcher(
        ["idiot", "worthless", "дурак"], ordinary=["worth", "less", "id"]
    )
    terms, term_ids, text_indices = extract_terms(pa.array(texts), matcher)
    actual = zip(terms.take(term_ids).to_pylist(), text_indices)
    assert [pair for pair in actual if pair[0] in matcher.wanted] == closed


def test_pooling_accumulates_weak_terms_and_does_not_dilute_strong_terms():
    def pool_margins(*texts: tuple[list[float], int]) -> np.ndarray:
        margins = [
            [*candidate_margins, *[-1.2] * n_clean]
            for candidate_margins, n_clean in texts
        ]
        text_indices = np.repeat(range(len(texts)), list(map(len, margins)))
        return pooling.pool_term_margins(
            np.concatenate(margins), text_indices, len(texts)
        )

    toxic = [([1.0], 200), ([-0.3, -0.4, -0.5], 200), ([-0.1], 20)]
    clean = [([-0.1], 900), ([], 200), ([], 0)]
    weights = pooling.fit_weights(
        pool_margins(*toxic * 20, *clean * 20), np.repeat([1, 0], 60)
    )
    scores = pooling.probabilities(
        pool_margins(*toxic, ([0.5], 100_000), *clean), weights
    )
    assert scores[:4].min() > 0.8 and scores[4:].max() < 0.2


def test_save_load_round_trip_preserves_scores(spark, tmp_path):
    rng = random.Random(5)
    labels_df = make_labels_df(spark, [0, 1] * 30)
    texts = [random_prose(rng, 2) + " IDIOT###" * (n % 2) for n in range(60)]
    docs_df = make_documents_df(spark, texts)
    metadata = [col("lang")]
    path = str(tmp_path)
    quality = QualityClassifier.fit(docs_df, labels_df, metadata)
    toxicity = ToxicityClassifier.fit(docs_df, labels_df)
    quality.save(spark, path)
    with pytest.raises(FileNotFoundError, match="no toxicity model"):
        ToxicityClassifier.load(spark, path)
    with pytest.raises(ValueError, match="reads 1 metadata"):
        QualityClassifier.load(spark, path)
    toxicity.save(spark, path)

    test_df = make_documents_df(spark, [*texts[:4], "an id iot", None])
    loaded = QualityClassifier.load(spark, path, metadata), ToxicityClassifier.load(
        spark, path
    )
    for before, after in zip((quality, toxicity), loaded):
        assert sorted(after.apply(test_df).collect()) == sorted(
            before.apply(test_df).collect()
        )


def test_detects_insults_with_inserted_separators_and_characters(spark):
    rng = random.Random(3)
    sentences = [(random_prose(rng, 1), 0) for _ in range(300)] + [
        (None, 1),
        ("idiot", None),
    ]
    sentences += [
        (f"{random_prose(rng, 1)[:-1]} {insult}.", 1) for insult in INSULTS * 8
    ]
    train_df = create_literal_df(spark, sentences, "text string, label int")
    classifier = ToxicityClassifier.fit_sentences(train_df)
    obfuscated = [
        "IDIOT",
        "i d i o t",
        "m.o.r.o.n",
        "stuupid",
        "idxiot",
        "worthlesss",
        "mor0on",
    ]
    obfuscated += ["stu pid", "mo r on", "wor- thl ess"]
    toxic = [f"{random_prose(rng, 3)} You {insult} there." for insult in obfuscated]
    clean = [
        random_prose(rng, 20_000),
        "An idea, a moral, a study of the world.",
        None,
        "",
        "123",
    ]
    scores = score_texts(spark, classifier, [*toxic, f"{clean[0]} moron", *clean])
    assert [score >= 0.3 for score in scores] == [True] * 11 + [False] * 5


def test_learns_co_occurring_insults_without_flagging_similar_clean_words(spark):
    rng = random.Random(4)
    sentences = [(f"{random_prose(rng, 1)} Come closer.", 0) for _ in range(100)]
    sentences += [(f"{random_prose(rng, 1)} Idiot.", 1) for _ in range(10)]
    for insult in ["pathetic", "loser", "losers", "looser", "closser"] * 5:
        sentences.append((f"{random_prose(rng, 1)} {insult} idiot.", 1))
    train_df = create_literal_df(spark, sentences, "text string, label int")
    classifier = ToxicityClassifier.fit_sentences(train_df)
    scores = score_texts(
        spark, classifier, ["How pathetic.", "A loser.", "A closer look."]
    )
    assert min(scores[:2]) > 0.7 and scores[2] < 0.05


@pytest.mark.parametrize(
    ("kind", "labels", "expected"),
    [
        (QualityClassifier, [], 0.5),
        (QualityClassifier, [1, 1], 0.75),
        (ToxicityClassifier, [], 0.018),
        (ToxicityClassifier, [1, 1], 0.018),
    ],
)
def test_scores_are_constant_for_empty_or_single_class_training_data(
    spark, kind, labels, expected
):
    docs_df = make_documents_df(spark, ["some text", "more text"][: len(labels)])
    classifier = kind.fit(docs_df, make_labels_df(spark, labels))
    assert score_texts(spark, classifier, ["some", None]) == pytest.approx(
        [expected] * 2, abs=1e-3
    )
    assert classifier.apply(make_documents_df(spark, [])).collect() == []


def test_sample_is_bounded_and_deduplicated(spark):
    docs_df = with_duplicate_and_null_ids(make_documents_df(spark, ["text"] * 50))
    with ScratchFolder(spark, "test") as scratch:
        sample = sample_labelled_documents(
            docs_df, make_labels_df(spark, [0, 1] * 500), 20, scratch
        ).collect()
    assert len(sample) == len({row.doc_id for row in sample}) == 20


@pytest.mark.parametrize(
    ("query", "label", "least_accuracy"),
    [
        (queries.quality_scores, "quality", 0.97),
        (queries.toxicity_scores, "toxic", 0.9),
    ],
)
def test_query_predicts_held_out_labels_without_leakage(
    spark, medium, tmp_path, query, label, least_accuracy
):
    scores_df = query(spark, medium)
    labels_df = read_table(spark, medium, "labels")
    joined_df = scores_df.join(labels_df, "doc_id")
    is_correct = (col("predicted") == col(label)).cast("int")
    assert (
        joined_df.filter("held_out").agg(avg(is_correct)).first()[0] >= least_accuracy
    )

    flipped = when(col("held_out"), 1 - col(label)).otherwise(col(label))
    joined_df.select("doc_id", flipped.alias(label)).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    no_metadata_df = (
        read_table(spark, medium, "documents").drop("lang", "source").repartition(3)
    )
    no_metadata_df.write.parquet(f"{tmp_path}/documents.parquet")
    assert_same_rows(query(spark, str(tmp_path)), scores_df)
