"""Main content extraction for a single web page."""

from collections.abc import Container, Iterable
from itertools import accumulate, compress

from txlake.llm.html_tree import HEADING_TAGS, PROSE_TAGS, Element, Page

# A child with at least this share of its parent's text is treated as the article, and its siblings are excluded.
_DOMINANT_SHARE = 2 / 3
# Prefer the title's container unless another container has at least this many times as much paragraph text.
_TITLE_WEIGHT = 3


class Article:
    """Extracts a page's article text by filtering out boilerplate and, on request, site template blocks."""

    def __init__(self, page: Page):
        self._page = page
        self._kept = [
            2 * block.link_chars <= len(block.text)
            or block.owner.tag in HEADING_TAGS
            or block.owner.tag == "p"
            for block in page.blocks
        ]
        self._remove(self._furniture())

    def remove_template(
        self, recurring_digests: Container[int], pervasive_digests: Container[int]
    ) -> int:
        """Remove subtrees in ``recurring_digests`` that are outside the article or also in ``pervasive_digests``.

        Returns the number of blocks in the removed subtrees.
        """
        matches = [
            element
            for element in self._page.elements
            if element.digest in recurring_digests
        ]
        if not matches:
            return 0
        main = self._main()
        return self._remove(
            element
            for element in matches
            if element.digest in pervasive_digests
            or element.end <= main.start
            or element.start >= main.end
        )

    def candidate_text(self) -> str:
        """Return the remaining text of the declared main element, falling back to the whole page."""
        return (
            self._text_of(
                self._declared_main(self._weights()) or self._page.elements[0]
            )
            if self._kept
            else ""
        )

    def text(self) -> str:
        """Return the article text, one block per line."""
        return self._text_of(self._main()) if self._kept else ""

    def _text_of(self, element: Element) -> str:
        span = slice(element.start, element.end)
        return "\n".join(
            block.text for block in compress(self._page.blocks[span], self._kept[span])
        )

    def _furniture(self) -> Iterable[Element]:
        """Yield the boilerplate elements.

        Headers are boilerplate only outside an article. Forms and elements with a boilerplate-like
        class or id are exempt if they wrap the article.
        """
        elements = self._page.elements
        wraps_main = set()
        wraps_title = set()
        in_article = set()
        for element in reversed(elements):
            if element.marks.is_main or element in wraps_main:
                wraps_main.update((element, element.parent))
            if element.tag == "h1" or element in wraps_title:
                wraps_title.add(element.parent)
        prefix_sums = self._weights()
        for element in elements:
            hints = element.marks
            if (
                element.tag == "article"
                or hints.is_main
                or element.parent in in_article
            ):
                in_article.add(element)
            if hints.is_furniture or (hints.is_header and element not in in_article):
                yield element
            elif hints.is_suspect and element not in wraps_main:
                if (
                    element not in wraps_title
                    or 2 * _text_weight(element, prefix_sums) < prefix_sums[-1]
                ):
                    yield element

    def _remove(self, elements: Iterable[Element]) -> int:
        """Remove the elements' blocks and return the block count.

        Elements must be in document order so that descendants of removed elements can be skipped.
        """
        count = last_end = 0
        for element in elements:
            if element.start >= last_end:
                self._kept[element.start : element.end] = [False] * (
                    element.end - element.start
                )
                count = count + element.end - element.start
                last_end = element.end
        return count

    def _weights(self) -> list[int]:
        """Return prefix sums of the retained non-link characters per block, from 0 up to the total."""
        sizes = (
            max(len(block.text) - block.link_chars, 0) for block in self._page.blocks
        )
        return list(
            accumulate(
                (
                    size * is_kept
                    for size, is_kept in zip(sizes, self._kept, strict=True)
                ),
                initial=0,
            )
        )

    def _declared_main(self, prefix_sums: list[int]) -> Element | None:
        """Return the ``<article>`` with more text than all others combined, else the first non-empty main element."""
        non_empty = [
            element
            for element in self._page.elements
            if _text_weight(element, prefix_sums)
        ]
        if articles := [element for element in non_empty if element.tag == "article"]:
            largest = max(
                articles, key=lambda article: _text_weight(article, prefix_sums)
            )
            others = (
                article
                for article in articles
                if not largest.start <= article.start < largest.end
            )
            if _text_weight(largest, prefix_sums) > sum(
                _text_weight(article, prefix_sums) for article in others
            ):
                return largest
        return next((element for element in non_empty if element.marks.is_main), None)

    def _main(self) -> Element:
        """Return the main content element.

        Tries the declared ``<article>``, the title's container, the declared main element, then the dominant container.
        """
        prefix_sums = self._weights()
        root = self._page.elements[0]
        declared = self._declared_main(prefix_sums)
        if declared and declared.tag == "article":
            return declared
        scope, children = declared or root, {}
        for element in self._page.elements[self._page.elements.index(scope) + 1 :]:
            if element.start < scope.end and _text_weight(element, prefix_sums):
                children.setdefault(element.parent, []).append(element)
        return (
            _find_titled_container(children, prefix_sums)
            or declared
            or _find_dominant_container(root, children, prefix_sums)
        )


def _find_titled_container(
    children: dict[Element, list[Element]], prefix_sums: list[int]
) -> Element | None:
    """Return the parent of an ``<h1>`` with the most paragraph text, if it qualifies as the article.

    Only direct child paragraphs count, so a long thread of short comments cannot outscore the article.
    """

    def paragraph_weight(container: Element) -> int:
        leaves = (
            child
            for child in children[container]
            if child not in children and child.tag != "h1"
        )
        return sum(_text_weight(leaf, prefix_sums) for leaf in leaves)

    candidates = (
        container
        for container, nodes in children.items()
        if any(child.tag == "h1" for child in nodes)
    )
    best = max(candidates, key=paragraph_weight, default=None)
    if best is None or _has_similar_sibling(best, children.get(best.parent, [])):
        return None
    return (
        best
        if _TITLE_WEIGHT * paragraph_weight(best) > max(map(paragraph_weight, children))
        else None
    )


def _find_dominant_container(
    main: Element, children: dict[Element, list[Element]], prefix_sums: list[int]
) -> Element:
    """Descend to the smallest container that holds most of the text, stopping before any prose would be dropped."""
    while siblings := children.get(main):
        largest = max(siblings, key=lambda child: _text_weight(child, prefix_sums))
        has_own_text = sum(
            _text_weight(child, prefix_sums) for child in siblings
        ) < _text_weight(main, prefix_sums)
        has_prose = has_own_text or any(child.tag in PROSE_TAGS for child in siblings)
        is_container = largest in children or largest.end - largest.start > 1
        is_dominant = _text_weight(
            largest, prefix_sums
        ) >= _DOMINANT_SHARE * _text_weight(main, prefix_sums)
        if (
            has_prose
            or _has_similar_sibling(largest, siblings)
            or not (is_container and is_dominant)
        ):
            break
        main = largest
    return main


def _has_similar_sibling(element: Element, siblings: list[Element]) -> bool:
    """Return whether a sibling has the same tag and classes. Layout tags without a class are too generic to match."""
    if element.tag in ("div", "td", "tr") and not element.marks.classes:
        return False
    return (
        sum(
            (other.tag, other.marks.classes) == (element.tag, element.marks.classes)
            for other in siblings
        )
        > 1
    )


def _text_weight(element: Element, prefix_sums: list[int]) -> int:
    return prefix_sums[element.end] - prefix_sums[element.start]
