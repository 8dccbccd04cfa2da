"""Score a page's HTML containers to identify its main content."""

import re
from collections.abc import Collection
from itertools import groupby
from operator import attrgetter

from xxhash import xxh3_64_intdigest

from verandah.llm.markup import Element, parse

CONTAINER_TAGS = frozenset("body main article section div td".split())
# Tags, ARIA roles and class or id keywords that indicate boilerplate.
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header label menu nav object select svg template "
    "video".split()
)
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu menubar navigation "
    "search".split()
)
BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert adverts advertisement advertising banner breadcrumb breadcrumbs "
    "comment comments consent cookie cookies disqus foot footer gdpr header masthead menu modal "
    "nav navbar navigation newsletter notice pager pagination popup promo related replies reply "
    "share sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar "
    "widget".split()
)
# Class or id keywords that indicate an article.
ARTICLE_WORDS = frozenset("article content entry main post story".split())

# Score multipliers for containers with an article tag, a headline, or an article-like name.
ARTICLE_BONUS = 4.0
HEADLINE_BONUS = 3.1
NAME_BONUS = 1.5

_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Prefixes of class names that describe the page or its state rather than the element's purpose.
_MODIFIER_PREFIX = re.compile(
    "(?:has|is|no|with|without|tag|category|author)[-_]", re.IGNORECASE
)
_GENERATED_ID = re.compile(r"\d[0-9a-f]*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class Page:
    """A parsed page. `paths` maps each normalised path's hash to its highest-scoring container.

    A path lists the tags, classes and ids of the containers from the body down. Generated numbers
    are masked so that the path is stable across pages that share a template.
    """

    def __init__(self, html: str) -> None:
        self._elements, self._texts = parse(html)
        self._labels = [_Label(element) for element in self._elements]
        self._own_text = [0] * len(self._elements)
        self._dropped = self._find_furniture()
        self._scores = self._score()
        self.paths: dict[int, int] = {}
        hashes = self._path_of = [0] * len(self._elements)
        for n, element in enumerate(self._elements):
            hashes[n] = hashes[element.parent]
            if n in self._scores:
                hashes[n] = (
                    xxh3_64_intdigest(self._labels[n].step.encode(), hashes[n]) >> 1
                )
                current_best = self.paths.setdefault(hashes[n], n)
                self.paths[hashes[n]] = max(current_best, n, key=self._scores.get)

    def best_path(self) -> int | None:
        """Return the top-scoring path (the deeper on ties), or None if no container has content."""
        score, _, path = max(
            (self._scores[n], n, path) for path, n in self.paths.items()
        )
        return path if score > 0 else None

    def digests(self) -> dict[int, int]:
        """Return a hash for each path, covering all non-boilerplate text in its containers."""
        sums = [0] * len(self._elements)
        digests = dict.fromkeys(self.paths, 0)
        for text in self._texts:
            if not self._dropped[text.element]:
                sums[text.element] += xxh3_64_intdigest(text.value.encode()) >> 32
        for n in range(len(sums) - 1, -1, -1):
            if n in self._scores:
                digests[self._path_of[n]] += sums[n]
            sums[self._elements[n].parent] += sums[n]
        return digests

    def text(self, path: int, without: Collection[int] = ()) -> str:
        """Extract the text at `path`, one block per line, skipping boilerplate and `without` paths."""
        root = self.paths[path]
        subtree = {root}
        for n in range(root + 1, len(self._elements)):
            is_excluded = n in self._scores and self._path_of[n] in without
            if self._elements[n].parent in subtree and not is_excluded:
                subtree.add(n)
        text_nodes = (
            t
            for t in self._texts
            if t.element in subtree and not self._dropped[t.element]
        )
        blocks = (
            "".join(t.value for t in line)
            for _, line in groupby(text_nodes, attrgetter("line"))
        )
        return "\n".join(filter(None, (" ".join(block.split()) for block in blocks)))

    def describe(self, path: int) -> str:
        """Format the path as a CSS-style selector, such as `body > div.page > article.post-N`."""
        n, steps = self.paths[path], []
        while n:
            if n in self._scores:
                steps.append(self._labels[n].step)
            n = self._elements[n].parent
        return " > ".join(["body", *reversed(steps)])

    def _find_furniture(self) -> list[bool]:
        """Flag boilerplate, hidden elements and link lists, along with their descendants."""
        elements = self._elements
        count = len(self._elements)
        text_chars, link_chars = [0] * count, [0] * count
        for text in self._texts:
            (link_chars if text.linked else text_chars)[text.element] += len(
                text.value.strip()
            )
        self._own_text = text_chars.copy()
        link_counts = [int(element.tag == "a") for element in elements]
        has_h1_or_main = [element.tag in ("h1", "main") for element in elements]
        for n in range(count - 1, 0, -1):
            parent = elements[n].parent
            text_chars[parent] += text_chars[n]
            link_chars[parent] += link_chars[n]
            link_counts[parent] += link_counts[n]
            has_h1_or_main[parent] |= has_h1_or_main[n]
        dropped = [False] * count
        in_article = [False] * count
        for n in range(1, count):
            tag = elements[n].tag
            parent = elements[n].parent
            label = self._labels[n]
            in_article[n] = in_article[parent] or (
                tag == "article" and not dropped[parent]
            )
            # A form or a wrapper with a boilerplate-like name may contain the whole page.
            wraps_page = (
                has_h1_or_main[n]
                and 2 * text_chars[n] > text_chars[0]
                and tag in {*CONTAINER_TAGS, "form"}
            )
            is_menu = (
                tag in ("div", "ul", "ol")
                and link_counts[n] > 2
                and link_chars[n] > 4 * text_chars[n]
            )
            is_boilerplate = (
                label.hidden or is_menu or (label.furniture and not wraps_page)
            )
            is_headline = (
                tag == "h1" and in_article[n] and self._labels[parent].is_header
            )
            dropped[n] = is_boilerplate or (dropped[parent] and not is_headline)
        return dropped

    def _score(self) -> dict[int, float]:
        """Score containers by their non-link text length plus half of each child's base score.

        Child containers count in full if they are inside an article, are sections with no class,
        or are siblings with the same class, since these are parts of a single text.
        """
        elements, labels = self._elements, self._labels
        sibling_counts: dict[tuple[int, str], int] = {}
        within_article = [False] * len(elements)
        for n, element in enumerate(elements):
            parent = element.parent
            within_article[n] = (
                within_article[parent] or elements[parent].tag == "article"
            )
            if classes := labels[n].classes:
                sibling_counts[parent, classes] = (
                    sibling_counts.get((parent, classes), 0) + 1
                )
        base_scores, scores = self._own_text.copy(), {}
        has_headline = [element.tag == "h1" for element in elements]
        for n in range(len(elements) - 1, -1, -1):
            if self._dropped[n]:
                continue
            tag = elements[n].tag
            parent = elements[n].parent
            weight = 1.0
            if tag in CONTAINER_TAGS:
                headline_bonus = HEADLINE_BONUS if n and has_headline[n] else 1.0
                scores[n] = base_scores[n] * max(labels[n].promise, headline_bonus)
                has_matching_sibling = (
                    sibling_counts.get((parent, labels[n].classes), 0) > 1
                )
                is_plain_section = tag == "section" and not labels[n].classes
                weight = (
                    1.0
                    if within_article[n] or has_matching_sibling or is_plain_section
                    else 0.5
                )
            else:
                has_headline[parent] |= has_headline[n]
            base_scores[parent] += weight * base_scores[n]
        return scores


class _Label:
    """Classification features derived from an element's tag and attributes."""

    __slots__ = ("classes", "furniture", "hidden", "is_header", "promise", "step")

    def __init__(self, element: Element) -> None:
        tag = self.step = element.tag
        self.classes, self.hidden = "", False
        self.furniture = tag in BOILERPLATE_TAGS
        self.is_header = tag == "header"
        self.promise = (
            ARTICLE_BONUS if tag == "article" else NAME_BONUS if tag == "main" else 1.0
        )
        if element.attributes:
            matches = _ATTRIBUTE.findall(element.attributes)
            self._read(
                {name.lower(): "".join(value) for name, *value in reversed(matches)}
            )

    def _read(self, attributes: dict[str, str]) -> None:
        self.hidden = "hidden" in attributes or bool(
            _HIDDEN_STYLE.search(attributes.get("style", ""))
        )
        self.furniture |= attributes.get("role", "").lower() in BOILERPLATE_ROLES
        self.classes = attributes.get("class", "")
        selectors = [
            f".{name}"
            for name in self.classes.split()
            if not _MODIFIER_PREFIX.match(name)
        ]
        # Skip heading and paragraph ids, which are generated from their text.
        if "id" in attributes and self.step in {*CONTAINER_TAGS, "ul", "ol", "table"}:
            selectors.append(f"#{attributes['id']}")
        if selectors:
            words = {
                word.lower()
                for selector in selectors
                for word in _WORD.findall(selector)
            }
            self.furniture |= not words.isdisjoint(BOILERPLATE_WORDS)
            self.is_header |= "header" in words
            self.promise = max(
                self.promise, 1.0 if words.isdisjoint(ARTICLE_WORDS) else NAME_BONUS
            )
            self.step += "".join(
                sorted({_GENERATED_ID.sub("N", selector) for selector in selectors})
            )
