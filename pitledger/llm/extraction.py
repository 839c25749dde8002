"""Extract the main text of web pages by maximum subsequence segmentation.

Based on Pasternack and Roth (2009). A page is tokenized into words, which have positive scores, and
tags, which have negative scores; one linear scan over the whole page finds the contiguous region
with the highest sum. Word and tag weights are learned from labelled pages, using these features:

- a tag's name, and whether it is inside the page's *main container*, the one densest in text;
- how a word's container relates to the main container, and whether its block is a menu;
- the *hints* in the names, classes and ids of a token's enclosing elements, such as `sidebar`.

A token is scored by the minimum of its feature weights.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from itertools import compress, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitledger.llm.blocks import map_partitions, sanitize_text
from pitledger.llm.markup import (
    ADVERT_WORDS,
    ARTICLE_WORDS,
    BLOCK_TAGS,
    CONTAINER_TAGS,
    HEADING_TAGS,
    Element,
    Token,
    parse,
)

# The penalty, in words, for a tag that never occurs in content; the minimum tag penalty; and the
# minimum word score. A row of links thus scores negative, and a table of single words positive.
_TAG_COST = 8.0
_LEAST_COST = 0.01
_LEAST_GAIN = 1e-6

# Hints assumed to indicate boilerplate. Labelled pages can override this prior.
_BOILERPLATE_HINTS = (
    ADVERT_WORDS
    | {"not shown"}
    | frozenset(
        "nav navbar navigation menu menubar toolbar topbar breadcrumb breadcrumbs pagination pager "
        "header masthead banner footer contentinfo copyright aside sidebar complementary related share "
        "social notice cookie cookies consent gdpr popup modal dialog newsletter subscribe signup "
        "button select template svg comment comments commentlist replies".split()
    )
)
# Hints that indicate boilerplate outside an article, but may be the topic of a section within it.
_TOPIC_HINTS = {
    "form",
    "discussion",
    "advertising",
    "sponsor",
    *(f"about {w}" for w in _BOILERPLATE_HINTS),
}

# Each feature's prior probability of being content, and the prior's strength as a token
# pseudo-count. Unlisted hints carry no penalty.
_TAGS = sorted(BLOCK_TAGS | {"a", "inline"})
_PRIORS = {
    "word": 0.95,
    "stray word": 0.6,
    "menu word": 0.2,
    "word beside an article": 0.1,
    **{f"<{tag}> inside": 0.9 for tag in _TAGS},
    **{f"<{tag}> outside": 0.1 if tag in CONTAINER_TAGS else 0.45 for tag in _TAGS},
    **{
        f"{kind} {location} in {hint}": probability
        for kind in ("word", "<tag>")
        for location, hints, probability in (
            ("inside", _BOILERPLATE_HINTS, 0.5),
            ("outside", _BOILERPLATE_HINTS | _TOPIC_HINTS, 0.1),
        )
        for hint in sorted(hints)
    },
}
_PRIOR_TOKENS = 20

# Maximum number of features to learn. The most frequent are kept.
MAX_FEATURES = 50_000

# A block is a menu if the fraction of its words inside links exceeds this threshold.
_MENU_RATIO_THRESHOLD = 0.7
# Word-count multipliers for selecting the main container: a boost for containers that start with
# a heading, a boost for those in the main element, and a floor for words penalized by a hint.
_HEADED_MERIT = {"h1": 4, "h2": 3}
_MAIN_MERIT = 1.9
_LEAST_MERIT = 1 / 8
# Minimum region score. Regions below it contain only links and boilerplate.
_LEAST_TOTAL = 0.1

# A token's base feature, its location ("inside" or "outside" the main text) and its context hints.
_Profile = tuple[str, str, frozenset[str]]


def best_region(scores: Iterable[float]) -> slice:
    """Return the slice with the highest positive sum, the earliest if tied (Kadane's algorithm)."""
    best_sum = 0.0
    region = slice(0, 0)
    running_sum = 0.0
    start = 0
    for index, score in enumerate(scores):
        if running_sum <= 0:
            running_sum, start = 0.0, index
        running_sum += score
        if running_sum > best_sum:
            best_sum = running_sum
            region = slice(start, index + 1)
    return region


def _split_into_blocks(tokens: Iterable[Token]) -> Iterator[list[Token]]:
    """Split tokens into runs of block tags and the runs of text and inline tags between them."""
    runs = groupby(
        tokens, lambda token: token.text is None and token.element.name in BLOCK_TAGS
    )
    return (list(run) for _, run in runs)


def _menu_flags(tokens: list[Token]) -> list[bool]:
    flags = []
    for block in _split_into_blocks(tokens):
        link_words = sum(token.words for token in block if token.element.in_link)
        word_tokens = (
            token
            for token in block
            if token.words and any(map(str.isalnum, token.text))
        )
        is_menu = link_words > 0 and link_words > _MENU_RATIO_THRESHOLD * sum(
            token.words for token in word_tokens
        )
        flags += [is_menu and block[0].element.block.name not in HEADING_TAGS] * len(
            block
        )
    return flags


def _collect_context_hints(
    elements: list[Element], weights: Mapping[str, float], ignored: set[Element]
) -> dict[Element | None, frozenset[str]]:
    """Map each element to its own or nearest inherited hints, plus weighted ancestor hints."""

    def has_weight(hint: str) -> bool:
        return (
            f"word inside in {hint}" in weights or f"word outside in {hint}" in weights
        )

    context_hints = {None: frozenset()}
    for element in elements:
        hints = context_hints[element.parent]
        if element.hints and element not in ignored:
            hints = element.hints.union(filter(has_weight, hints))
        context_hints[element] = hints
    return context_hints


def _score_headed_containers(tokens: list[Token]) -> dict[Element, float]:
    """Return boosts for each heading's container, and the next text's container if nested in it."""
    boosts, heading = {}, None
    for element in (token.element for token in tokens if token.words):
        container = element.container
        is_heading = element.block.name in _HEADED_MERIT
        if is_heading:
            heading = element.block
        is_under_heading = (
            heading
            and heading.container.start <= container.start < heading.container.end
        )
        if is_under_heading and not (is_heading and container.is_page):
            boosts[container] = max(
                boosts.get(container, 0), _HEADED_MERIT[heading.name]
            )
        heading = heading if is_heading else None
    return boosts


def _find_main_container(
    tokens: list[Token],
    heading_boosts: Mapping[Element, float],
    token_weights: Iterable[float],
) -> Element:
    """Return the container with the highest weighted non-link word count, or its enclosing article.

    An article that contains the headline takes priority, regardless of its length.
    """
    word_counts = Counter({tokens[0].element.container: 0})
    for (_, element, _, count), weight in zip(tokens, token_weights, strict=True):
        if count and not element.in_link:
            word_counts[element.container] += count * weight
            # A container may be just a paragraph or section of its parent container.
            parent = (element.container.parent or element).container
            if parent in heading_boosts and parent.has_landmark and not parent.is_page:
                word_counts[parent] += count * weight
            elif element.block is element.container:
                word_counts[parent] += count * weight / 2

    def score_container(container: Element) -> tuple[bool, float]:
        in_lead_article = (
            container.article is not None and container.article.has_landmark
        )
        main_boost = _MAIN_MERIT if container.in_main else 1
        return in_lead_article, word_counts[
            container
        ] * main_boost * heading_boosts.get(container, 1)

    best_container = max(word_counts, key=score_container)
    return best_container.article or best_container


def _find_content_start(
    main_container: Element, ancestors: set[Element], tokens: list[Token]
) -> int:
    """Return the offset of the main container or of the last headline before it, at any distance.

    If the main container starts with a heading, a headline in a separate container is treated as
    the site name and ignored.
    """
    headline = main_container
    for offset, element, _, word_count in tokens:
        if word_count and offset > main_container.start:
            is_site_name = (
                element.block.name in _HEADED_MERIT
                and headline.container not in ancestors
            )
            return main_container.start if is_site_name else headline.start
        is_post_title = (
            element.block.name == "h2" and element.container is main_container.parent
        )
        if word_count and (
            element.block.name == "h1" or (is_post_title and headline is main_container)
        ):
            headline = element.block
    return main_container.start


def _self_and_ancestors(element: Element | None) -> Iterator[Element]:
    while element is not None:
        yield element
        element = element.parent


def _outside_word_feature(
    container: Element, main_container: Element, heading_boosts: Mapping[Element, float]
) -> str:
    """Classify words outside the main container. Text may continue in a parent or similar one."""
    if main_container.name == "article":
        is_sibling = (
            container.article is not None
            and container.article.parent is main_container.parent
        )
        return (
            "stray word"
            if is_sibling and not main_container.has_landmark
            else "word beside an article"
        )
    is_similar = (
        container.name == "section"
        or container.attributes == main_container.attributes != ""
    )
    is_parent = (
        not container.is_page
        and main_container.parent is not None
        and container is main_container.parent.container
    )
    if is_parent or (container.name == main_container.name and is_similar):
        return "word"
    has_article_hint = any(
        hint.removeprefix("about ") in ARTICLE_WORDS for hint in container.hints
    )
    is_peer = heading_boosts.get(container, 0) >= heading_boosts.get(main_container, 0)
    is_article = has_article_hint or (
        container.name == "article" and main_container.is_page
    )
    return "stray word" if is_peer or is_article else "word beside an article"


def _build_features(
    base_feature: str, location: str, hints: frozenset[str]
) -> tuple[str, ...]:
    kind = "<tag>" if base_feature.startswith("<") else "word"
    return base_feature, *(f"{kind} {location} in {hint}" for hint in hints)


def _score_profile(profile: _Profile, weights: Mapping[str, float]) -> float:
    return min(weights.get(feature, 1.0) for feature in _build_features(*profile))


class _Page:
    """A page's `tokens` and their feature `profiles`, with embedded boilerplate removed."""

    def __init__(self, html: str, weights: Mapping[str, float]) -> None:
        elements, self.tokens = parse(html)
        self.profiles: list[_Profile] = []
        if not self.tokens:
            return
        heading_boosts, context_hints = _score_headed_containers(
            self.tokens
        ), _collect_context_hints(elements, weights, set())
        hint_scores = {
            hints: _score_profile(("", "outside", hints), weights)
            for hints in {*context_hints.values()}
        }
        token_weights = (
            max(hint_scores[context_hints[token.element]], _LEAST_MERIT)
            for token in self.tokens
        )
        main_container = _find_main_container(
            self.tokens, heading_boosts, token_weights
        )
        ancestors = set(_self_and_ancestors(main_container))
        if main_container in heading_boosts or main_container.in_main:
            # Elements that wrap the article are not boilerplate, so ignore their hints.
            context_hints = _collect_context_hints(elements, weights, ancestors)
        self.profiles = list(
            self._profiles(main_container, ancestors, heading_boosts, context_hints)
        )
        self._drop_inserts(elements, ancestors)

    def _profiles(
        self,
        main_container: Element,
        ancestors: set[Element],
        heading_boosts: Mapping,
        context_hints: Mapping,
    ) -> Iterator[_Profile]:
        is_self_contained = main_container.has_landmark or main_container.is_page
        start = (
            main_container.start
            if is_self_contained
            else _find_content_start(main_container, ancestors, self.tokens)
        )
        for token, is_menu in zip(self.tokens, _menu_flags(self.tokens), strict=True):
            offset, element, text, _ = token
            # Treat cells as part of the surrounding text unless the page uses a table layout.
            container = (
                element.container if main_container.in_cell else element.division
            )
            in_main_span = start < offset < main_container.end and (
                container is main_container or not main_container.is_page
            )
            word_feature = (
                "word"
                if in_main_span
                else _outside_word_feature(container, main_container, heading_boosts)
            )
            is_inside = in_main_span or (
                word_feature == "word"
                and (text is not None or element is not container)
            )
            location = (
                "inside"
                if is_inside and not (is_menu and offset < main_container.start)
                else "outside"
            )
            tag = (
                element.name
                if element.name in BLOCK_TAGS or element.name == "a"
                else "inline"
            )
            base_feature = (
                f"<{tag}> {location}"
                if text is None
                else "menu word" if is_menu else word_feature
            )
            yield base_feature, location, context_hints[element]

    def _drop_inserts(self, elements: list[Element], ancestors: set[Element]) -> None:
        """Drop mid-text boilerplate, which a region cannot skip. The scan handles the rest."""
        boilerplate = set()
        for element in elements:
            if element not in ancestors and (
                element.is_insert or element.parent in boilerplate
            ):
                boilerplate.add(element)
        token_profiles = list(zip(self.tokens, self.profiles, strict=True))
        text_offsets = [
            token.at
            for token, (base_feature, _, _) in token_profiles
            if token.words
            and base_feature in ("word", "stray word")
            and token.element not in boilerplate
        ]
        if text_offsets and boilerplate:
            keep_mask = [
                element not in boilerplate
                or (
                    location == "outside"
                    and not text_offsets[0] < offset < text_offsets[-1]
                )
                for (offset, element, _, _), (_, location, _) in token_profiles
            ]
            self.tokens = list(compress(self.tokens, keep_mask))
            self.profiles = list(compress(self.profiles, keep_mask))


def _compute_feature_weight(
    feature: str, content_count: int = 0, total_count: int = 0
) -> float:
    probability = (content_count + _PRIOR_TOKENS * _PRIORS.get(feature, 1)) / (
        total_count + _PRIOR_TOKENS
    )
    if feature.startswith("<"):
        return -max(_TAG_COST * (1 - 2 * probability), _LEAST_COST)
    return max(2 * probability - 1, _LEAST_GAIN)


PRIOR_WEIGHTS = {feature: _compute_feature_weight(feature) for feature in _PRIORS}


def label_by_article_element(pages: DataFrame) -> DataFrame:
    """Return `html` and a weak label, `content_html`, for pages with exactly one `<article>`."""
    open_tag_pattern = r"(?is)<article(?:\s[^<>]*+)?>"
    article_pages = pages.select("html").where(
        F.regexp_count("html", F.lit(open_tag_pattern)) == 1
    )
    return article_pages.withColumn(
        "content_html", F.regexp_extract("html", f"{open_tag_pattern}(.*)</article", 1)
    )


def fit_weights(labelled_pages: DataFrame) -> dict[str, float]:
    """Fit weights from how often each feature occurs in the content of the labelled pages.

    A page's label, `content_html`, is the substring of its `html` that holds the main text. Pages
    whose label is null, empty or not found are skipped; if none remain, returns `PRIOR_WEIGHTS`.
    """

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            token_counts = Counter()
            for html, content in zip(
                batch[0].to_pylist(), batch[1].to_pylist(), strict=True
            ):
                if not content or (start := html.find(content)) < 0:
                    continue
                page = _Page(html, PRIOR_WEIGHTS)
                for token, profile in zip(page.tokens, page.profiles, strict=True):
                    token_counts[
                        profile, start <= token.at < start + len(content)
                    ] += token.size
            rows = (
                (feature, count * is_content, count)
                for (profile, is_content), count in token_counts.items()
                for feature in _build_features(*profile)
            )
            yield list(zip(*rows, strict=True))

    texts = labelled_pages.select(sanitize_text("html"), sanitize_text("content_html"))
    counts = map_partitions(
        texts, count_features, "feature string, in_content long, seen long"
    )
    totals = counts.groupBy("feature").agg(
        F.sum("in_content"), F.sum("seen").alias("seen")
    )
    top_features = totals.orderBy(F.desc("seen"), "feature").take(MAX_FEATURES)
    return PRIOR_WEIGHTS | {
        row.feature: _compute_feature_weight(*row) for row in top_features
    }


def _render_blocks(tokens: list[Token]) -> Iterator[str]:
    """Yield the text of each block. One `<br>` becomes a space, and two in a row end the block."""
    for block in _split_into_blocks(tokens):
        parts, after_break = [], False
        for token in block:
            is_break = token.text is None and token.element.name == "br"
            if is_break and after_break:
                yield " ".join("".join(parts).split())
                parts = []
            parts.append(" " if is_break else token.text or "")
            after_break = is_break or (after_break and not token.words)
        yield " ".join("".join(parts).split())


def extract_page_text(html: str, weights: Mapping[str, float] = PRIOR_WEIGHTS) -> str:
    """Return the text of a page's highest-scoring region."""
    page = _Page(html, weights)
    profile_scores = {
        profile: _score_profile(profile, weights) for profile in set(page.profiles)
    }
    scores = [
        profile_scores[p] * token.size
        for token, p in zip(page.tokens, page.profiles, strict=True)
    ]
    if sum(scores[region := best_region(scores)]) < _LEAST_TOTAL:
        return ""
    # The region may span a share bar or a notice. Drop words whose hints give them the minimum
    # score, except in a `<section>`, whose hints more likely describe its topic.
    boilerplate_profiles = {
        p
        for p in profile_scores
        if p[1] == "inside" and _score_profile(("", *p[1:]), weights) <= _LEAST_GAIN
    }
    content_tokens = [
        token
        for token, profile in zip(
            page.tokens[region], page.profiles[region], strict=True
        )
        if not (
            token.words
            and profile in boilerplate_profiles
            and token.element.container.name != "section"
        )
    ]
    return "\n\n".join(filter(None, _render_blocks(content_tokens)))


def extract_main_text(
    pages: DataFrame, weights: Mapping[str, float] = PRIOR_WEIGHTS
) -> DataFrame:
    """Replace each row's `html` with its main `text`, overwriting any existing `text` column.

    Removes scripts and styles, as well as ads, forms, hidden elements and other boilerplate
    embedded in the text. Character references are decoded, whitespace within a block is collapsed,
    and blocks are separated by a blank line. A page that is null or has no words gives an empty
    string. Long pages are processed in linear time, without truncation. Rows are processed
    independently with no shuffle: duplicate rows and nulls in other columns are preserved, and
    empty input gives empty output.
    """

    @F.arrow_udf("string")
    def extract_text_udf(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [extract_page_text(html.as_py(), weights) for html in html_batch],
            pa.string(),
        )

    return pages.withColumn("text", extract_text_udf(sanitize_text("html"))).drop(
        "html"
    )
