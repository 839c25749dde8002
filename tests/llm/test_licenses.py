"""Tests for license scanning. The notices here are synthetic and do not license anything."""

from __future__ import annotations

import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from pitledger.definitions import get_sql_definition
from pitledger.llm.licenses import NOTICES, evaluate, restriction, scan_licenses
from pitledger.llm.queries import license_report
from tests.llm.corpus import documents, sql_rows, with_colliding_columns, write_corpus
from tests.support.tables import tuples

LICENSE_TREES = st.recursive(
    st.sampled_from(["cc0", "mit", "mpl", "gpl", "cc-by-nc"]),
    lambda children: st.tuples(children, st.sampled_from(["AND", "OR"]), children),
)


def format_expression(tree, parent_operator: str = "OR") -> str:
    """Format an expression tree, adding parentheses only where precedence requires them."""
    if isinstance(tree, str):
        return tree
    left, operator, right = tree
    text = f"{format_expression(left, operator)} {operator} {format_expression(right, operator)}"
    return f"({text})" if (operator, parent_operator) == ("OR", "AND") else text


def value(tree) -> float:
    if isinstance(tree, str):
        return restriction(tree)
    return (min if tree[1] == "OR" else max)(value(tree[0]), value(tree[2]))


@given(LICENSE_TREES)
def test_restriction_score_matches_tree_evaluation(tree):
    assert evaluate(format_expression(tree)).restriction == value(tree)


def test_evaluate_handles_precedence_exceptions_and_labels():
    terms = evaluate(
        "CC-BY-NC-4.0 or GPL-2.0+ WITH Classpath-exception-2.0 AND Apache-2.0"
    )
    assert terms == (
        "(cc-by-nc-4.0 OR ((gpl-2.0+ WITH classpath-exception-2.0) AND apache-2.0))",
        {"cc-by-nc", "gpl-2", "apache-2"},
        0.4,
    )
    assert evaluate("(" * 5000 + "LicenseRef-own" + ")" * 5000).restriction == 0.8


def test_evaluate_handles_very_long_expression():
    terms = evaluate(" OR ".join(f"own-{i}x" for i in range(100_000)) + " OR MIT")
    assert (len(terms.labels), terms.restriction) == (100_001, 0.2)
    assert terms.expression.startswith("(" * 100_000 + "own-0x OR own-1x) OR own-2x)")


@pytest.mark.parametrize(
    "expression",
    ["", "MIT OR", "AND MIT", "MIT ISC", "(MIT", "MIT)", "()", "(MIT OR ISC) WITH x"],
)
def test_rejects_malformed_expressions(expression):
    with pytest.raises(ValueError, match="place|incomplete|bracket|WITH"):
        evaluate(expression)


def test_notices_and_spdx_tags_yield_expected_labels_and_scores(spark):
    expected = {
        None: ([], 0.0),
        "thunder the MIT licenses": ([], 0.0),
        "Released UNDER the\nMIT-License.": (["mit"], 0.2),
        "GNU General Public License, version 3. All rights reserved": (
            ["all-rights-reserved", "gpl-3"],
            1.0,
        ),
        "é /* SPDX-License-Identifier: (CC-BY-NC-4.0 OR MIT) */\nAND more": (
            ["cc-by-nc", "mit"],
            0.2,
        ),
        "<!-- SPDX-License-Identifier: ISC --> SPDX-License-Identifier: MPL-2.0.": (
            ["isc", "mpl-2"],
            0.4,
        ),
        "SPDX-License-Identifier: MIT OR": (["unknown"], 0.8),
        "SPDX-License-Identifier: MIT Copyright (c) 2020 Ann and Bo": (["mit"], 0.2),
        "SPDX-License-Identifier: (GPL-2.0 WITH Own-note). This file is": (
            ["gpl-2"],
            0.4,
        ),
        "SPDX-License-Identifier: MIT AND LicenseRef-own": (
            ["licenseref-own", "mit"],
            0.8,
        ),
        "SPDX-License-Identifier: MIT but parts are GPL-3.0": (["unknown"], 0.8),
        "SPDX-License-Identifier: GPL-3.0-only with no warranty": (["gpl-3"], 0.6),
        "SPDX-License-Identifier: GPL-3.0 WITH NO WARRANTY": (["gpl-3"], 0.6),
        "SPDX-License-Identifier: GPL-3.0 or later": (["gpl-3"], 0.6),
        "SPDX-License-Identifier: MIT. See the python docs": (["mit"], 0.2),
        "SPDX-License-Identifier: MIT (see the python docs)": (["mit"], 0.2),
        "SPDX-License-Identifier: MIT AND Beerware": (["beerware", "mit"], 0.8),
        "Shared as CC BY-NC-SA 4.0": (["cc-by-nc-sa"], 0.9),
    }
    result_df = scan_licenses(
        with_colliding_columns(documents(spark, enumerate(expected)))
    )
    assert [
        row[1:] for row in tuples(result_df.select("doc_id", "labels", "score"))
    ] == [*expected.values()]


def test_automaton_matches_naive_phrase_search(spark):
    rng = random.Random(1)
    phrases = [phrase.split() for phrase in NOTICES]
    fragments = [
        *phrases,
        *(words[1:] for words in phrases),
        *(words[:-1] for words in phrases),
    ]
    texts = [sum(rng.choices(fragments, k=12), []) for _ in range(200)]
    expected = [
        sorted(
            (i, " ".join(p))
            for p in phrases
            for i in range(len(t))
            if t[i:][: len(p)] == p
        )
        for t in texts
    ]
    raw_texts = (
        "".join(w.title() + rng.choice(" ,-\n") for w in words) for words in texts
    )
    result_df = scan_licenses(documents(spark, enumerate(raw_texts)))
    matches = tuples(result_df.select("doc_id", "notices.word", "notices.phrase"))
    assert [list(zip(*columns, strict=True)) for _, *columns in matches] == expected


def test_handles_overlapping_custom_phrases_and_duplicate_rows(spark):
    result_df = scan_licenses(
        documents(spark, [(None, "NÉ né Né, né")] * 2), {"né né": "twice"}
    )
    assert (
        tuples(result_df.select("doc_id", "n_words", "notices.word"))
        == [(None, 4, [1, 2])] * 2
    )


def test_base_notices_match_sql_definition(spark, samples, tmp_path):
    texts = [
        None,
        "cc by nc-sa, CC_BY_NC cc by ncx écc by nc cc by nc",
        "Apache License, Version 2.0 and under the mit license; apache license version 20",
        "filler " * 300_000 + "under the MIT license",
        "SPDX-License-Identifier: " * 20_000,
    ]
    rows = [{"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)]
    for folder in (
        write_corpus(tmp_path, {"documents": rows}),
        str(samples / "sf0.01"),
    ):
        report = tuples(license_report(spark, folder))
        expected = sql_rows(folder, get_sql_definition("base_license_notices"))
        assert [row[:6] for row in report] == expected
        for *_, base_labels, labels, score, _ in report:
            assert (
                set(base_labels.split(",")) <= {"", *labels.split(",")}
                and 0 <= score <= 1
            )
