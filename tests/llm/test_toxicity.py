"""The insults and threats in this module are synthetic test data."""

import math
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from msgledger.llm.clause_grammar import (
    SYMBOLS,
    ClauseMatcher,
    build_transducer_cascade,
    grammar,
)
from msgledger.llm.queries import read, toxicity_scores
from msgledger.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from msgledger.session import create_local_dataframe
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    collect_row_counts,
    documents,
    generate_text,
    with_conflicting_columns,
)


def labels(spark, rows):
    return create_local_dataframe(spark, rows, "doc_id long, toxic int").selectExpr(
        "*", "'other' AS text"
    )


def apply(transducer, symbols):
    state, outputs, weights = 0, [], []
    for symbol in symbols:
        state, output, weight = transducer.arcs[state][symbol]
        outputs.append(output)
        weights.append(weight)
    return outputs, weights


@settings(deadline=None)
@given(st.lists(st.sampled_from(SYMBOLS), max_size=30))
def test_composed_transducer_matches_cascade(symbols):
    outputs, stage_weights = symbols, []
    for transducer in build_transducer_cascade():
        outputs, weights = apply(transducer, outputs)
        stage_weights.append(weights)
    assert apply(grammar(), symbols) == (
        outputs,
        pytest.approx(list(map(math.prod, zip(*stage_weights)))),
    )


@pytest.mark.parametrize(
    "text, weights",
    [
        ("What an idiot.", [0.8]),
        ("IDIOTS, all of you! Stupid", [2.0, 0.8]),
        ("You are a total idiot", [3.0]),
        ("You aren’t an idiot", [0.1]),
        ("Not now. Idiot", [0.8]),
        ("He said you are an idiot. Moron.", [0.2, 0.8]),
        ('The word "idiot" is rude', [0.08]),
        ('An open " quote\nidiot', [0.8]),
        ("I will really hurt you", [5.0]),
        ("Go kill yourself", [5.0]),
        ("I will never hurt you", [0.25]),
        ("This command will kill the process", []),
        ("A foolproof jerky recipe", []),
    ],
)
def test_clause_weights_depend_on_context(text, weights):
    clauses = ClauseMatcher(ToxicityModel().insults).clauses(text)
    assert [clause.weight for clause in clauses] == pytest.approx(weights)


def test_drops_toxic_rows_and_preserves_edge_cases_without_labels(spark):
    toxic_rows = [
        (20, "You are a stupid idiot.", "en", "a"),
        (21, "I will kill you", "en", "a"),
    ]
    non_toxic_rows = [
        (22, 'She wrote "you are an idiot", which is not nice.', "en", "a"),
        *EDGE_CASE_ROWS,
    ]
    docs = with_conflicting_columns(documents(spark, toxic_rows + non_toxic_rows))
    result = drop_toxic(docs, fit_toxicity(docs, labels(spark, [])))
    assert collect_row_counts(result, "doc_id", "text") == Counter(
        row[:2] for row in non_toxic_rows
    )
    assert_columns_preserved(result, docs)


def test_learned_stem_matches_unlabelled_word_forms(spark):
    texts = [
        generate_text(n, 40, 200) + (f" zorg{n}. Worm Zorg{n}b" if n % 5 == 0 else "")
        for n in range(300)
    ]
    docs = documents(spark, texts)
    model = fit_toxicity(
        docs, labels(spark, [(n, int(n % 5 == 0)) for n in range(200)])
    )
    flagged_df = score_toxicity(docs, model).filter("score >= 0.3")
    assert set(collect_row_counts(flagged_df, "doc_id")) == {
        (n,) for n in range(0, 300, 5)
    }
    matcher = ClauseMatcher(model.insults)
    assert matcher.clauses("zorgish") and not matcher.clauses("words that work")


def test_duplicate_toxic_texts_do_not_prevent_learning_other_insults(spark):
    texts = [
        generate_text(n, 40, 200) + " zorg" * (n % 5 == 0 or n < 3) for n in range(300)
    ]
    docs = documents(spark, texts + [f"{generate_text(999, 40, 200)} idiot"] * 600)
    labels_df = labels(spark, [(n, int(n % 5 == 0 or n >= 300)) for n in range(900)])
    assert "zorg" in fit_toxicity(docs, labels_df).insults


def test_scores_all_rows_with_edge_case_labels_and_documents(spark, odd_docs):
    label_rows = [
        (1, 1),
        (2, 0),
        (3, None),
        (None, 1),
        (5, 0),
        (5, 1),
        (6, 7),
        (99, 1),
        (2**62, 0),
    ]
    scores = score_toxicity(
        odd_docs, fit_toxicity(odd_docs, labels(spark, label_rows))
    ).collect()
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 <= row.score <= 1 for row in scores
    )


def test_empty_input_returns_no_rows(spark, no_docs):
    assert score_toxicity(
        no_docs, fit_toxicity(no_docs, labels(spark, [(1, 1)]))
    ).isEmpty()


def test_held_out_f1_score(spark, medium_dir):
    scored_df = toxicity_scores(spark, medium_dir).join(
        read(spark, medium_dir, "labels"), "doc_id"
    )
    confusion = collect_row_counts(scored_df.filter("held_out"), "toxic", "predicted")
    assert (
        2 * confusion[1, 1] / (2 * confusion[1, 1] + confusion[0, 1] + confusion[1, 0])
        >= 0.85
    )
