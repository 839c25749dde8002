"""Tests for line deduplication. All names, addresses and log lines are synthetic."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

from pitledger.llm.lines import TemplateRules, drop_recurring_lines
from tests.llm.corpus import documents, random_text, with_colliding_columns
from tests.support.tables import NO_BROADCAST, settings, tuples


def clean_texts(spark, texts, **rules) -> list[str]:
    result_df = drop_recurring_lines(
        documents(spark, enumerate(texts)), TemplateRules(**rules)
    )
    return [text for _, text in tuples(result_df)]


def reference_clean_texts(texts: list[str], rules: TemplateRules) -> list[str]:
    """Deduplicate lines in pure Python. Assumes distinct texts with no values such as numbers."""

    def get_fields(tokens: list[str]) -> list[tuple]:
        return [(len(tokens), *tokens[:2], *field) for field in enumerate(tokens[2:])]

    lines = {
        (doc, line): None for doc, text in enumerate(texts) for line in text.split("\n")
    }
    support = Counter(field for _, line in lines for field in get_fields(line.split()))
    distinct_lines = {line for _, line in lines}
    line_counts = Counter(
        field for line in distinct_lines for field in get_fields(line.split())
    )
    templates = defaultdict(set)
    template_docs = defaultdict(set)
    first_seen = {}
    for order, (doc, line) in enumerate(lines):
        fields, size = get_fields(line.split()), len(line.split())
        min_fields = (
            max(math.ceil(rules.similarity * size), min(size, rules.min_constants)) - 2
        )
        cutoff = sorted(map(support.get, fields), reverse=True)[min_fields - 1]
        templates[line].add(
            frozenset(field for field in fields if support[field] >= cutoff)
        )
        if sum(line_counts[field] > 1 for field in fields) >= min_fields:
            prefix = fields[: len(fields) - min_fields + 1]
            candidates = (
                first_seen.setdefault(field, (order, doc, line)) for field in prefix
            )
            if votes := Counter(entry for entry in candidates if entry[2] != line):
                _, match_doc, match_line = max(
                    votes, key=lambda entry: (votes[entry], entry)
                )
                if (
                    len(common := frozenset(fields) & {*get_fields(match_line.split())})
                    >= min_fields
                ):
                    templates[line].add(common)
                    template_docs[common].add(match_doc)
        for template in templates[line]:
            template_docs[template].add(doc)

    def is_duplicate(doc: int, template: frozenset) -> bool:
        min_docs = max(
            rules.min_documents, rules.min_repeated_tokens / (2 + len(template))
        )
        return (
            doc > min(template_docs[template])
            and len(template_docs[template]) >= min_docs
        )

    def should_keep(doc: int, line: str) -> bool:
        return not any(is_duplicate(doc, template) for template in templates[line])

    return [
        "\n".join(line for line in text.split("\n") if should_keep(doc, line))
        for doc, text in enumerate(texts)
    ]


def test_variable_fields_are_generalised(spark):
    rng = random.Random(1)
    bodies = [random_text(rng, 40) for _ in range(30)]
    texts = [
        f"Posted by {random_text(rng, 1)} from {rng.choice('NESW')} on 2024-01-{n} at noon\n{body}\n\n"
        f"{n}:00 mail u{n}@example.com about this page"
        for n, body in enumerate(bodies)
    ]
    assert clean_texts(spark, texts) == [
        texts[0],
        *(f"{body}\n" for body in bodies[1:]),
    ]
    assert clean_texts(spark, texts, keep_first=False) == [
        f"{body}\n" for body in bodies
    ]


def test_document_frequency_threshold_depends_on_line_length(spark):
    rng = random.Random(2)
    passage = random_text(rng, 55)
    bodies = [random_text(rng, 30) for _ in range(8)]
    texts = [
        f"{body}\nYes.\n{n} {n + 1} {n + 2} total" for n, body in enumerate(bodies)
    ]
    texts[2] += f"\n{bodies[2]}" * 30
    with_passage = [f"{passage}\n{texts[0]}", f"{texts[1]}\n {passage}\r", *texts[2:]]
    assert clean_texts(spark, with_passage) == [with_passage[0], *texts[1:]]


def test_skewed_leaves_match_reference_implementation(spark):
    rng = random.Random(3)

    def random_line() -> str:
        tail = rng.choices("abcdefgh", [30, 9, 3, 1, 1, 1, 1, 1], k=rng.randint(1, 8))
        return " ".join(["hot", rng.choice("xy"), *tail])

    texts = list({"\n".join(random_line() for _ in range(4)): None for _ in range(400)})
    expected = reference_clean_texts(texts, TemplateRules(min_documents=4))
    with settings(spark, NO_BROADCAST):
        assert clean_texts(spark, texts, min_documents=4) == expected
    assert 0.1 < sum(map(len, expected)) / sum(map(len, texts)) < 0.9


def test_long_lines_are_generalised_token_by_token(spark):
    rng = random.Random(6)
    notices = [
        (random_text(rng, size), slots)
        for size in (50, 120, 200)
        for slots in (3, 8, 16)
    ]

    def fill_template(notice: str, slots: int, name: str) -> str:
        words = notice.split()
        for slot in range(slots):
            words[3 + (len(words) - 3) * slot // slots] = name
        return " ".join(words)

    bodies = [random_text(rng, 60) for _ in range(4)]
    texts = [
        "\n".join([body, *(fill_template(*notice, name) for notice in notices)])
        for body, name in zip(bodies, "ABCD", strict=True)
    ]
    assert clean_texts(spark, texts) == [texts[0], *bodies[1:]]


def test_long_lines_near_similarity_threshold_match_reference_implementation(spark):
    rng = random.Random(7)
    texts = []
    for _ in range(60):
        words = random_text(rng, size := rng.randint(11, 200)).split()
        positions = rng.sample(range(2, size), int(0.35 * size) + rng.randint(-1, 1))
        texts += [
            " ".join(name if n in positions else word for n, word in enumerate(words))
            for name in "ABC"[: rng.randint(2, 3)]
        ]
    expected = reference_clean_texts(texts, TemplateRules())
    with settings(spark, NO_BROADCAST):
        assert clean_texts(spark, texts) == expected
    assert 30 < expected.count("") < len(texts) - 70


def test_matches_brute_force_pairwise_comparison(spark):
    rng = random.Random(8)

    def random_words(count: int) -> list[str]:
        return random_text(rng, count).split()

    def mutate(template: list[str]) -> list[str]:
        changes = dict(zip(rng.sample(range(17), 2), random_words(2), strict=True))
        return [changes.get(position, word) for position, word in enumerate(template)]

    def random_line() -> str:
        fields = (
            mutate(rng.choice(templates)) if rng.random() < 0.4 else random_words(17)
        )
        return " ".join(["one leaf", *fields, str(rng.randrange(99))])

    def is_similar(left: str, right: str) -> bool:
        pairs = zip(left.split(), right.split(), strict=True)
        return (
            sum(a == b or (a.isdigit() and b.isdigit()) for a, b in pairs) >= 0.65 * 20
        )

    def deduplicate_lines(text: str) -> str:
        earlier = "\n".join(texts[: texts.index(text)]).splitlines()
        return "\n".join(
            a for a in text.split("\n") if not any(is_similar(a, b) for b in earlier)
        )

    templates = [random_words(17) for _ in range(60)]
    texts = ["\n".join(random_line() for _ in range(3)) for _ in range(150)]
    texts += rng.choices(texts, k=50)
    assert clean_texts(spark, texts) == list(map(deduplicate_lines, texts)) != texts


def test_duplicate_documents_and_unrelated_lines_do_not_prevent_deduplication(spark):
    rng = random.Random(9)
    shared = random_text(rng, 17)
    pair = [f"same leaf {shared} {suffix}" for suffix in ("left", "right")]
    others = [
        f"same leaf {random_text(rng, 17)} {suffix}" for suffix in ("left", "right")
    ]
    assert clean_texts(spark, [*others, *pair, *others]) == [
        *others,
        pair[0],
        "",
        *others,
    ]


def test_handles_nulls_duplicates_ties_and_colliding_columns(spark):
    rng = random.Random(4)
    notice = random_text(rng, 20)
    dup_text = random_text(rng, 20)
    rows = [
        (None, f"{notice}\na"),
        *[(5, f"b\n{notice}")] * 2,
        (6, notice),
        (7, None),
        (8, ""),
    ]
    docs_df = with_colliding_columns(
        documents(spark, [*rows, (1, dup_text), (2, dup_text), (3, dup_text)])
    )
    result_df = drop_recurring_lines(docs_df, report_as="dropped")
    assert result_df.columns == docs_df.columns
    assert tuples(result_df.select("doc_id", "text", "dropped")) == [
        (None, "a", [0]),
        *((doc_id, dup_text, []) for doc_id in (1, 2, 3)),
        *[(5, f"b\n{notice}", [])] * 2,
        (6, "", [0]),
        (7, None, []),
        (8, "", []),
    ]
    assert tuples(result_df.select("lines", "doc").distinct()) == [("extra", "extra")]


def test_handles_document_with_many_lines(spark):
    notice = "this very notice comes again and again on every page\n"
    body = f"{random_text(random.Random(5), 9)}\n"
    assert clean_texts(spark, [notice, (notice + body) * 40_000]) == [
        notice,
        body * 40_000,
    ]
