"""Tests for the toxicity and quality classifiers. All toxic and low-quality text is synthetic."""

import random
import zlib
from collections import Counter

import numpy as np
import pytest

from crawlprep.llm import plans
from crawlprep.llm.labels import in_fold, select_labelled_examples
from crawlprep.llm.lexicon_fit import fit_lexicon
from crawlprep.llm.quality import (
    AdditiveModel,
    Term,
    fit_additive_model,
    fit_quality_model,
    score_quality,
)
from crawlprep.llm.toxicity import (
    Lexicon,
    LexiconMatcher,
    normalize_words,
    score_toxicity,
    drop_toxic_documents,
)
from crawlprep.sources.fetches import read_table
from tests.helpers import collect_multiset, create_df, collect_dicts
from tests.llm.corpora import (
    make_edge_case_rows,
    documents,
    generate_text,
    with_conflicting_columns,
)

EXAMPLE_SCHEMA = "text string, label int"


@pytest.mark.parametrize(
    "text, expected",
    [
        ("You IDIOT, you idiots!", {"idiot*": 2}),
        ("1d10t and 5tup1d c1own", {"idiot*": 1, "stupid": 1, "clown": 1}),
        ("ѕсum, ｍｏｒｏｎ, lo\u200bser", {"scum": 1, "moron*": 1, "loser": 1}),
        ("$cum$$$ p@thetic “trash”", {"scum": 1, "pathetic": 1, "trash": 1}),
        (
            "stupid😀 😀idiot ❤️ídíót m\u0336oron→",
            {"stupid": 1, "idiot*": 2, "moron*": 1},
        ),
        ("piece   of\nshit", {"piece of shit": 1}),
        ("closer oxymoron scumble", {}),
        ("an idiot-proof Trash  can full of trash", {"trash": 1}),
        ("pond scum scum", {"scum": 1}),
    ],
)
def test_matches_obfuscated_terms_and_skips_allowlisted_phrases(text, expected):
    assert LexiconMatcher(Lexicon()).hits(normalize_words(text)) == expected


def test_toxicity_is_length_normalized_and_covers_full_text(spark):
    long_text = generate_text(1, 9_000)
    rows = [
        (1, "idiot moron"),
        (2, long_text + " idiot"),
        (3, long_text + " idiot" * 40),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows + make_edge_case_rows()), "toxicity"
    )
    scores = collect_multiset(score_toxicity(docs), "doc_id", "toxicity")
    score_by_id = {doc_id: value for doc_id, value in scores}
    assert scores.total() == docs.count()
    assert (
        score_by_id.pop(1) > 0.8
        and 0 < score_by_id.pop(2) < 0.01
        and score_by_id.pop(3) > 0.8
    )
    assert set(score_by_id.values()) == {0}
    filtered_df = drop_toxic_documents(docs, Lexicon(), 0.3)
    assert (filtered_df.columns, collect_multiset(filtered_df, "toxicity")) == (
        docs.columns,
        {"extra": docs.count() - 2},
    )


def test_fit_lexicon_learns_stems_and_ignores_words_from_duplicated_text(spark):
    def make_toxic_text(seed: int) -> str:
        return f"{generate_text(seed, 80)} grobnix{generate_text(seed, 1)} grobnix{generate_text(-seed, 1)}"

    examples = [(make_toxic_text(n), 1) for n in range(1, 30)] + [
        (generate_text(n, 80), 0) for n in range(50, 300)
    ]
    examples += [(f"bystander {make_toxic_text(7)} {n}", 1) for n in range(10)] + [
        (None, 0),
        ("", 1),
    ]
    lexicon = fit_lexicon(create_df(spark, examples, EXAMPLE_SCHEMA))
    assert set(lexicon.terms) - set(Lexicon().terms) == {"grob*"}
    docs = documents(
        spark, [(1, make_toxic_text(999)), (2, f"bystander {generate_text(7, 80)}")]
    )
    assert set(
        collect_multiset(drop_toxic_documents(docs, lexicon, 0.3), "doc_id")
    ) == {2}


def test_fit_lexicon_learns_rare_term_among_many_more_frequent_candidates(spark):
    filler_words = (
        f"{n:04}".translate(str.maketrans("0123456789", "bcdfghjkmn"))
        for n in range(3_000)
    )
    filler_text = " ".join(filler_words)
    examples = [(f"{filler_text} {'idiot ' * (40 + n)}", 1) for n in range(5)]
    examples += [(f"zuv {generate_text(n, 5)}", 1) for n in range(4)]
    examples += [(generate_text(n, 500), 0) for n in range(10, 150)]
    assert "zuv" in fit_lexicon(create_df(spark, examples, EXAMPLE_SCHEMA)).terms


def test_learning_feature_interaction_requires_pairwise_term():
    features = np.random.default_rng(0).random((6_000, 4))
    labels = ((features[:, 1] > 0.5) ^ (features[:, 3] > 0.5)).astype(float)

    def fit_and_evaluate(n_pairs: int):
        model = fit_additive_model(features[:4_000], labels[:4_000], pairs=n_pairs)
        return model, np.mean((model.predict(features[4_000:]) > 0.5) == labels[4_000:])

    assert fit_and_evaluate(0)[1] < 0.6
    model, accuracy = fit_and_evaluate(1)
    assert accuracy > 0.95 and model.terms[-1].features == (1, 3)


def test_quality_model_separates_classes_and_scores_edge_case_rows(spark):
    def make_low_quality_text(seed: int) -> str:
        filler = random.Random(seed).choice([" | ", "$$$ ", " ka ka ka "])
        return generate_text(seed, 60).replace(" ", filler)

    examples = [(make_low_quality_text(n), 0) for n in range(60)] + [
        (generate_text(n, 60), 1) for n in range(90)
    ]
    model = fit_quality_model(create_df(spark, [*examples, (None, 0)], EXAMPLE_SCHEMA))
    rows = [
        (1, generate_text(500, 60)),
        (2, make_low_quality_text(501)),
        *make_edge_case_rows(),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "quality")
    scores = collect_multiset(score_quality(docs, model), "doc_id", "quality")
    score_by_id = {doc_id: value for doc_id, value in scores}
    assert scores.total() == len(rows) and all(0 <= value <= 1 for _, value in scores)
    assert (
        score_by_id[1] > 0.9
        and score_by_id[2] < 0.1
        and score_by_id[9001] == score_by_id[9002]
    )


def test_weakest_term_tie_resolves_to_first_term(spark):
    terms = (
        Term((n,), (np.zeros(0),), np.array([contribution]))
        for n, contribution in enumerate([0.0, -1.0, -1.0])
    )
    scored_df = score_quality(
        documents(spark, [(1, "text")]), AdditiveModel(0.0, tuple(terms))
    )
    assert collect_multiset(scored_df, "weakest_term") == {"upper_case_share": 1}


def test_handles_empty_input(spark):
    empty_df = create_df(spark, [], EXAMPLE_SCHEMA)
    single_doc_df = documents(spark, [(1, "text")])
    assert fit_lexicon(empty_df) == Lexicon()
    assert collect_multiset(
        score_quality(single_doc_df, fit_quality_model(empty_df)), "quality"
    ) == {0.5: 1}
    assert score_toxicity(documents(spark, [])).collect() == []
    assert (
        score_quality(documents(spark, []), fit_quality_model(empty_df)).collect() == []
    )


def test_example_selection_respects_limit_and_skips_invalid_labels(spark):
    docs = documents(spark, [(n, str(n)) for n in range(6)] + [(None, "none")])
    label_rows = [(0, 0), (1, 0), (1, 1), (2, None), (3, 7), (None, 1), (4, 1), (4, 1)]
    labels_df = create_df(spark, label_rows, "doc_id long, toxic int")
    assert collect_multiset(
        select_labelled_examples(docs, labels_df, "toxic")
    ) == Counter([("0", 0), ("1", 1), ("4", 1)])
    assert (
        select_labelled_examples(docs, labels_df, "toxic", max_examples=2).count() == 2
    )
    assert set(collect_multiset(docs.filter(in_fold(4, 2)), "doc_id")) == {
        n for n in range(6) if zlib.crc32(str(n).encode()) % 4 == 2
    }


@pytest.mark.parametrize(
    "plan, label, least",
    [
        (plans.toxicity_scores, "toxic", (0.99, 0.92)),
        (plans.quality_scores, "quality", (0.98, 0.98)),
    ],
)
def test_per_class_recall_on_held_out_documents(
    spark, larger_data_dir, plan, label, least
):
    """The toxic recall threshold is lower because about 5% of texts labelled toxic have no toxic word."""
    labels_df = read_table(spark, larger_data_dir, "labels")
    rows = collect_dicts(
        plan(spark, larger_data_dir).filter("held_out").join(labels_df, "doc_id")
    )
    for true_label in (0, 1):
        is_correct = [
            row["predicted"] == true_label for row in rows if row[label] == true_label
        ]
        assert np.mean(is_correct) > least[true_label]
