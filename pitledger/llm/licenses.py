"""Scan texts for licence notices and SPDX identifier tags.

An Aho-Corasick automaton finds every phrase and tag in a single pass over a text's words. The
expression after a tag is parsed with the shunting-yard algorithm and scored by how much it
restricts reuse: OR takes the least restrictive operand, and AND the most restrictive.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Mapping
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import ahocorasick
from pyspark.sql import DataFrame

from pitledger.llm.blocks import flat_map_values, sanitize_text

# Maps licence notice phrases to licence labels.
NOTICES = {
    "under the mit license": "mit",
    "the mit license mit": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "apache license version 2": "apache-2",
    "apache license 2 0": "apache-2",
    "apache org licenses license 2 0": "apache-2",
    "redistribution and use in source and binary forms": "bsd",
    "bsd 2 clause": "bsd-2-clause",
    "bsd 3 clause": "bsd-3-clause",
    "isc license": "isc",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "gnu lesser general public license": "lgpl",
    "gnu general public license": "gpl",
    "gnu general public license version 2": "gpl-2",
    "gnu general public license version 3": "gpl-3",
    "gnu affero general public license": "agpl",
    "gnu free documentation license": "gfdl",
    "cc0 1 0": "cc0",
    "cc by 3 0": "cc-by",
    "cc by 4 0": "cc-by",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "cc by nc": "cc-by-nc",
    "cc by nc sa": "cc-by-nc-sa",
    "cc by nc nd": "cc-by-nc-nd",
    "creative commons attribution": "cc-by",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution share alike": "cc-by-sa",
    "creative commons attribution noderivatives": "cc-by-nd",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution non commercial": "cc-by-nc",
    "released into the public domain": "public-domain",
    "all rights reserved": "all-rights-reserved",
}

# Restriction score per licence family, from 0 to 1. The longest matching prefix applies.
RESTRICTIONS = {
    **dict.fromkeys(["public-domain", "cc0", "unlicense", "0bsd"], 0.0),
    **dict.fromkeys(
        ["mit", "apache", "bsd", "isc", "zlib", "bsl", "python", "cc-by"], 0.2
    ),
    **dict.fromkeys(["mpl", "epl", "cddl", "lgpl"], 0.4),
    **dict.fromkeys(["gpl", "gfdl", "eupl", "cc-by-sa"], 0.6),
    **dict.fromkeys(["agpl", "sspl"], 0.7),
    **dict.fromkeys(["cc-by-nc", "cc-by-nd", "busl"], 0.9),
    "all-rights-reserved": 1.0,
}
UNKNOWN_RESTRICTION = 0.8

_SPDX_TAG = "spdx license identifier"
_PRECEDENCE = {"or": 1, "and": 2, "with": 3}

# Lowercases A-Z and replaces non-alphanumeric ASCII characters with spaces.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()
_WORD_PATTERN = re.compile(rb"[^ ]+")
_EXPRESSION_PATTERN = re.compile(rb"[ \t\"':=]*([A-Za-z0-9.+:() \t-]*)")
_SYMBOL_PATTERN = re.compile(r"[()]|[a-z0-9]+(?:[.:-][a-z0-9]+)*\+?", re.IGNORECASE)
_SENTENCE_END_PATTERN = re.compile(r"\.\s")
_VERSION_SUFFIX_PATTERN = re.compile(r"(\.0)?(-only|-or-later|\+)?$")


class LicenseTerms(NamedTuple):
    """A fully parenthesized licence expression with its labels and restriction score."""

    expression: str
    labels: frozenset[str]
    restriction: float


def _normalize_label(symbol: str) -> str:
    label = _VERSION_SUFFIX_PATTERN.sub("", symbol)
    return label.rstrip("0123456789.").rstrip("-") if label.startswith("cc-") else label


def _get_license_family(label: str) -> str | None:
    families = (
        family for family in RESTRICTIONS if f"{label}-".startswith(f"{family}-")
    )
    return max(families, key=len, default=None)


def restriction(label: str) -> float:
    """Return a licence's restriction score. Unknown licences are assumed to be restrictive."""
    return RESTRICTIONS.get(_get_license_family(label), UNKNOWN_RESTRICTION)


def _to_postfix(symbols: list[str]) -> Iterator[str]:
    """Convert an infix expression to postfix with the shunting-yard algorithm."""
    operator_stack, expects_operand = [], True
    for symbol in symbols:
        if expects_operand == (symbol == ")" or symbol in _PRECEDENCE):
            raise ValueError(f"{symbol!r} is out of place")
        expects_operand = symbol == "(" or symbol in _PRECEDENCE
        if symbol == ")" or symbol in _PRECEDENCE:
            while operator_stack and _PRECEDENCE.get(
                operator_stack[-1], -1
            ) >= _PRECEDENCE.get(symbol, 0):
                yield operator_stack.pop()
        if expects_operand:
            operator_stack.append(symbol)
        elif symbol != ")":
            yield symbol
        elif not operator_stack or operator_stack.pop() != "(":
            raise ValueError("a bracket was never opened")
    if expects_operand or "(" in operator_stack:
        raise ValueError("the expression is incomplete")
    yield from reversed(operator_stack)


def evaluate(expression: str) -> LicenseTerms:
    """Evaluate an SPDX expression case-insensitively. Raise `ValueError` if it is malformed.

    WITH has the highest precedence and OR the lowest. GPL with an exception is scored as LGPL.
    """
    # To keep the runtime linear, the stack tracks operand ranges and the string is built last.
    operands = []
    stack = []
    operators = {}
    open_parens = Counter()
    close_parens = Counter()
    for symbol in _to_postfix(_SYMBOL_PATTERN.findall(expression.lower())):
        if symbol not in _PRECEDENCE:
            stack.append((len(operands), restriction(_normalize_label(symbol))))
            operands.append(symbol)
            continue
        (middle, right_score), (first, left_score), last = (
            stack.pop(),
            stack.pop(),
            len(operands) - 1,
        )
        if symbol != "with":
            score = (min if symbol == "or" else max)(left_score, right_score)
        elif last > first + 1:
            raise ValueError("WITH joins one licence and one exception")
        else:
            score = (
                RESTRICTIONS["lgpl"]
                if operands[first].startswith("gpl")
                else left_score
            )
        stack.append((first, score))
        operators[middle] = f" {symbol.upper()} "
        open_parens[first] += 1
        close_parens[last] += 1
    indexed_operands = list(enumerate(operands))
    return LicenseTerms(
        "".join(
            operators.get(i, "") + "(" * open_parens[i] + s + ")" * close_parens[i]
            for i, s in indexed_operands
        ),
        frozenset(
            _normalize_label(symbol)
            for i, symbol in indexed_operands
            if operators.get(i) != " WITH "
        ),
        stack.pop()[1],
    )


def _is_prose(symbol: str, previous: str) -> bool:
    """Return whether `symbol` cannot continue the expression after the `previous` symbol."""
    word = symbol.lower()
    if word in _PRECEDENCE or word == ")":
        return False
    if previous.lower() not in (*_PRECEDENCE, "(", ""):
        return True
    # Recognize unknown licence names by non-letter characters or by case, as in `OR Beerware`.
    looks_like_name = (
        not previous.islower() and not symbol.islower() and not symbol.isupper()
    )
    return word.isalpha() and not (
        _get_license_family(word) or looks_like_name or not previous
    )


def _strip_trailing_prose(line: str) -> str:
    """Return the leading SPDX expression from the remainder of a tag's line.

    If the trailing prose names another licence version, return the whole sentence.
    """
    sentence = _SENTENCE_END_PATTERN.split(line, maxsplit=1)[0]
    end = 0
    previous = ""
    for match in _SYMBOL_PATTERN.finditer(sentence):
        if _is_prose(match[0], previous):
            trailing_words = _SYMBOL_PATTERN.findall(sentence[match.start() :].lower())
            mentions_license = any(
                _get_license_family(_normalize_label(word))
                for word in trailing_words
                if not word.isalpha()
            )
            return sentence if mentions_license else sentence[:end]
        previous = match[0]
        if previous.lower() not in (*_PRECEDENCE, "("):
            end = match.end()
    return sentence


def _build_automaton(notices: Mapping[str, str]) -> ahocorasick.Automaton:
    """Build an automaton that matches space-padded phrases in UTF-8 bytes decoded as Latin-1."""
    automaton = ahocorasick.Automaton()
    for phrase, label in {**notices, _SPDX_TAG: None}.items():
        if not (words := phrase.encode().translate(_NORMALIZATION_TABLE).split()):
            raise ValueError(f"the phrase {phrase!r} has no words")
        pattern = b" ".join([b"", *words, b""]).decode("latin-1")
        automaton.add_word(pattern, (len(words), phrase, label))
    automaton.make_automaton()
    return automaton


def _parse_spdx_tags(
    text: bytes, tag_starts: list[int]
) -> Iterator[tuple[LicenseTerms | None, range]]:
    """For the tag at each word index, yield its terms (None if malformed) and their word range."""
    word_ends = (
        [
            word.end()
            for word in _WORD_PATTERN.finditer(text.translate(_NORMALIZATION_TABLE))
        ]
        if tag_starts
        else []
    )
    for tag_start, next_start in pairwise([*tag_starts, None]):
        first_word = tag_start + len(_SPDX_TAG.split())
        limit = (
            len(text)
            if next_start is None
            else word_ends[next_start] - len(_SPDX_TAG.split()[0])
        )
        expression = _strip_trailing_prose(
            _EXPRESSION_PATTERN.match(text, word_ends[first_word - 1], limit)[
                1
            ].decode()
        )
        try:
            terms = evaluate(expression)
        except ValueError:
            yield None, range(0)
        else:
            yield terms, range(
                first_word,
                first_word
                + len(expression.encode().translate(_NORMALIZATION_TABLE).split()),
            )


def _scan_text(text: bytes, automaton: ahocorasick.Automaton) -> Iterator[tuple]:
    words = text.translate(_NORMALIZATION_TABLE).split()
    haystack = b" ".join([b"", *words, b""]).decode("latin-1")
    notices = []
    tag_starts = []
    previous_end = 0
    words_seen = 0
    for end, (phrase_length, phrase, label) in automaton.iter(haystack):
        words_seen += haystack.count(" ", previous_end, end)
        previous_end = end
        if label is None:
            tag_starts.append(words_seen - phrase_length)
        else:
            notices.append((words_seen - phrase_length, phrase, label))

    # Matches are ordered by end offset, so the longest phrase at each start overwrites the others.
    labels_by_start = {word_index: label for word_index, _, label in notices}
    labels, scores, expressions = set(), [0.0], []
    for terms, span in _parse_spdx_tags(text, tag_starts):
        labels |= terms.labels if terms else {"unknown"}
        scores.append(terms.restriction if terms else UNKNOWN_RESTRICTION)
        expressions += [terms.expression] if terms else []
        for word_index in span:
            labels_by_start.pop(word_index, None)
    scores += map(restriction, set(labels_by_start.values()))
    yield len(words), sorted(notices), expressions, sorted(
        {*labels, *labels_by_start.values()}
    ), max(scores)


def scan_licenses(docs: DataFrame, notices: Mapping[str, str] = NOTICES) -> DataFrame:
    """Scan each row's full `text` for licences, ignoring ASCII punctuation and ASCII case.

    Returns `doc_id`, `n_words`, `notices` (every phrase match, with its zero-based starting `word`,
    `phrase` and `label`), the `expressions` of well-formed tags, the sorted `labels` and a `score`.
    The score is the highest restriction found, or 0 if there is none. For labels and score, the
    longest phrase at each start takes precedence, an expression overrides phrases within it, and a
    malformed tag counts as an 'unknown' licence. A tag's line may end in prose that names no
    licence. Null text is treated as empty, and runtime is linear in text length. Rows are processed
    independently with no shuffle: null ids and duplicate rows are preserved, and empty input gives
    empty output. Other columns are ignored.
    """
    texts = docs.select("doc_id", sanitize_text("text").cast("binary").alias("text"))
    schema = (
        "n_words long, notices array<struct<word: long, phrase: string, label: string>>, "
        "expressions array<string>, labels array<string>, score double"
    )
    return flat_map_values(
        texts, "text", partial(_scan_text, automaton=_build_automaton(notices)), schema
    )
