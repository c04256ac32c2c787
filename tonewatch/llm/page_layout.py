"""Detect the content and boilerplate regions of a web page from its markup and text density."""

from collections import Counter
from collections.abc import Iterator
from itertools import takewhile

from tonewatch.llm.html_blocks import HEADING_TAGS, Element, Page
from tonewatch.llm.page_vocabulary import (
    COMMENT_LABEL,
    COMMENT_WORDS,
    CONTAINER_TAGS,
    CONTENT_WORDS,
    BOILERPLATE_LABEL,
    BOILERPLATE_TAGS,
    BOILERPLATE_WORDS,
    HEADER_WORDS,
    LEGAL_NOTICE,
    score_boilerplate_name,
    tokenize_names,
)

# Main content detection ignores text with a boilerplate score of at least CLEAR_HINT and weights legal notices by
# NOTICE_SHARE.
CLEAR_HINT, NOTICE_SHARE = 0.5, 0.02

_LABEL_TAGS = HEADING_TAGS - {"h1"} | {"p"}
_COMMENT_THREAD_TAGS = CONTAINER_TAGS | {"ol", "ul"}


class PageLayout:
    """Identifies the elements in article markup, the text-dense main content (``core``), and similar containers.

    ``furniture`` holds the elements identified as boilerplate by their tags. Names and labels only contribute to
    ``hints``, which are boilerplate scores from 0 to 1.
    """

    def __init__(self, page: Page):
        self.page = page
        self.words = {
            element: tokenize_names(element.names) for element in page.elements
        }
        self.containers = {}
        for element in page.elements:
            is_container = element.tag in CONTAINER_TAGS
            self.containers[element] = (
                element if is_container else self.containers[element.parent.block]
            )
        self.articles = self._with_descendants(
            {element for element in page.elements if self._is_article(element)}
        )
        self.furniture, self.hints = self._furniture()
        self.notices = self._notices()
        self.prose = [
            block
            for block in page.blocks
            if block.element not in self.furniture
            and self.hints[block.element] < CLEAR_HINT
        ]
        self.core = self._core()
        self.like_core = self._like_core()
        self.headline = self._headline()

    def _with_descendants(self, elements: set[Element]) -> set[Element]:
        expanded = set(elements)
        for element in self.page.elements:
            if element.parent and element.parent.block in expanded:
                expanded.add(element)
        return expanded

    def _is_article(self, element: Element) -> bool:
        return element.tag in ("article", "main") or not {
            "main",
            "articleBody",
        }.isdisjoint(element.names.split())

    def _furniture(self) -> tuple[set[Element], dict[Element, float]]:
        boilerplate_roots = set()
        own_hints = self._name_hints() | dict.fromkeys(
            self._labelled() | self._loose_labels(), 1.0
        )
        content_elements = self._with_descendants(
            self.articles
            | {
                element
                for element, words in self.words.items()
                if words & CONTENT_WORDS - {"main"}
            }
        )
        for element, words in self.words.items():
            # A header inside an article contains its headline, so it is not boilerplate.
            is_page_header = (
                element.tag == "header" or words & HEADER_WORDS
            ) and element not in content_elements
            if element.tag in BOILERPLATE_TAGS or (
                is_page_header and element.tag == "header"
            ):
                boilerplate_roots.add(element)
            elif element.tag == "form":
                own_hints[element] = 1.0
            elif is_page_header:
                own_hints[element] = max(own_hints.get(element, 0), CLEAR_HINT)
        # A boilerplate tag that encloses <main> was left unclosed, so do not treat it as boilerplate.
        main_ancestors = set(
            _iter_self_and_ancestors(
                next(
                    (
                        element
                        for element in self.page.elements
                        if element.tag == "main"
                    ),
                    None,
                )
            )
        )
        boilerplate = self._with_descendants(boilerplate_roots - main_ancestors)
        hints = {}
        wrappers = main_ancestors | self._wrappers(boilerplate)
        for element in self.page.elements:
            inherited = hints[element.parent.block] if element.parent else 0.0
            hints[element] = (
                inherited
                if element in wrappers
                else max(inherited, own_hints.get(element, 0.0))
            )
        return boilerplate, hints

    def _name_hints(self) -> dict[Element, float]:
        """Compute boilerplate scores from each element's own names.

        The id of a heading or a section of paragraphs is usually an anchor naming a topic, so its score is halved,
        or set to zero if it repeats the heading text.
        """
        anchor_targets, headings = set(), {}
        for element in self.page.elements:
            if element.tag in ("p", "section"):
                anchor_targets.add(element.parent.block)
        for block in self.page.blocks:
            if block.element.tag in HEADING_TAGS:
                anchor_targets.add(block.element)
                for target in (block.element, block.element.parent.block):
                    headings.setdefault(target, block.text)

        def score_name(element: Element, name: str) -> float:
            if name != element.id or element not in anchor_targets:
                return score_boilerplate_name(name)
            return (
                0.0
                if tokenize_names(name) <= tokenize_names(headings.get(element, ""))
                else score_boilerplate_name(name) / 2
            )

        candidates = (
            element
            for element, words in self.words.items()
            if words & BOILERPLATE_WORDS
        )
        return {
            element: max(score_name(element, name) for name in element.names.split())
            for element in candidates
        }

    def _labelled(self) -> set[Element]:
        """Return the containers whose text starts with a boilerplate label such as 'Comments'."""
        seen, labelled = set(), set()
        for block in self.page.blocks:
            container = self.containers[block.element]
            if (
                container not in seen
                and block.element.tag != "h1"
                and BOILERPLATE_LABEL.fullmatch(block.text)
            ):
                labelled.add(container)
            seen.update(
                list(
                    takewhile(
                        lambda element: element not in seen,
                        _iter_self_and_ancestors(block.element),
                    )
                )
            )
        return {
            element for element in labelled if element.tag in ("div", "section", "td")
        }

    def _loose_labels(self) -> set[Element]:
        """Return boilerplate labels found among other text, plus the containers and lists after a comment heading.

        A label such as 'Comments' followed by a plain paragraph is treated as an article heading.
        """
        blocks = [
            block for block in self.page.blocks if block.element.tag in _LABEL_TAGS
        ]
        block_counts = Counter(block.element for block in blocks)
        standalone_blocks = (
            block for block in blocks if block_counts[block.element] == 1
        )
        labels = {
            block.element: block.text
            for block in standalone_blocks
            if BOILERPLATE_LABEL.fullmatch(block.text)
        }
        comment_labels = {
            element for element, text in labels.items() if COMMENT_LABEL.fullmatch(text)
        }
        boilerplate = labels.keys() - comment_labels
        active_label_by_parent = {}
        for element in self.page.elements:
            if element in comment_labels:
                active_label_by_parent[element.parent] = element
            elif element.tag not in _COMMENT_THREAD_TAGS or self._is_named_content(
                element
            ):
                active_label_by_parent.pop(element.parent, None)
            elif (
                label := active_label_by_parent.get(element.parent)
            ) and label.tag in HEADING_TAGS:
                boilerplate |= {label, element}
        return boilerplate

    def _notices(self) -> set[Element]:
        """Return the containers outside article markup that contain only a cookie or copyright notice."""
        containers = [self.containers[block.element] for block in self.page.blocks]
        block_counts = Counter(containers)
        notices = {
            container
            for container, block in zip(containers, self.page.blocks)
            if block_counts[container] == 1 and LEGAL_NOTICE.search(block.text)
        }
        parent_containers = {
            self.containers[child.parent.block]
            for child in self.containers.values()
            if child.parent
        }
        return self._with_descendants(notices - parent_containers - self.articles)

    def _wrappers(self, boilerplate: set[Element]) -> set[Element]:
        """Return the elements that wrap the article, even if their names suggest boilerplate.

        A wrapper encloses a headline or the first content element and holds most of the text. An element that encloses
        a headline also qualifies if it is named as content.
        """
        text_lengths = Counter()
        elements = [
            element for element in self.page.elements if element not in boilerplate
        ]
        comments = self._with_descendants(
            {element for element, words in self.words.items() if words & COMMENT_WORDS}
        )
        candidates = (
            element
            for element in elements
            if self._is_named_content(element) and element not in comments
        )
        first_content = next(
            (
                element
                for element in candidates
                if not self.words[element] & BOILERPLATE_WORDS
            ),
            None,
        )
        h1_ancestors = {element for element in elements if element.tag == "h1"}
        for block in self.page.blocks:
            text_lengths[block.element] += len(block.text) * (
                block.element not in boilerplate
            )
        for element in reversed(self.page.elements[1:]):
            text_lengths[element.parent.block] += text_lengths[element]
            if element in h1_ancestors:
                h1_ancestors.add(element.parent.block)

        half_length = text_lengths[self.page.elements[0]] / 2
        large_wrappers = {
            element
            for element in h1_ancestors.union(_iter_self_and_ancestors(first_content))
            if text_lengths[element] > half_length
        }
        return large_wrappers | set(
            filter(self._is_named_content, h1_ancestors - comments)
        )

    def _is_named_content(self, element: Element) -> bool:
        return element.tag == "article" or not self.words[element].isdisjoint(
            CONTENT_WORDS
        )

    def _core(self) -> set[Element]:
        """Return the main content elements.

        Selects the container with the most prose in or just below it, then expands to its enclosing article or to
        siblings with the same tag and classes.
        """
        scores = Counter()
        block_counts = Counter(block.element for block in self.prose)
        for block in self.prose:
            container = self.containers[block.element]
            block_score = (
                0.1
                if block.element.tag == "h1"
                else len(block.text) * (1 - block.link_share)
            )
            block_score *= (
                NOTICE_SHARE
                if block.element in self.notices
                else 1 - self.hints[block.element] / CLEAR_HINT
            )
            # A container with a single block of direct text may act as a paragraph of its parent container.
            is_paragraph = container is block.element and block_counts[container] == 1
            for weight in (1.0, 0.8, 0.4) if is_paragraph else (1.0, 0.5):
                scores[container] += weight * block_score
                if not container.parent:
                    break
                container = self.containers[container.parent.block]
        if not scores:
            return set()

        h1_containers = {
            self.containers[block.element]
            for block in self.prose
            if block.element.tag == "h1"
        }

        def score_container(element: Element) -> float:
            is_content = self._is_named_content(element)
            in_article = element in self.articles
            bonus = (
                1
                if self.words[element] & HEADER_WORDS
                else (1 + 2 * (element in h1_containers)) * (1 + is_content)
            )
            return (
                scores[element]
                * bonus
                * (1 + in_article)
                / (1 + (element.tag in ("", "body")))
            )

        best = max(scores, key=score_container)
        if article := next(
            (
                element
                for element in _iter_self_and_ancestors(best)
                if element.tag == "article"
            ),
            None,
        ):
            return self._with_descendants({article})
        core_roots = {best}
        if _get_classes(best) or best.tag == "section":
            core_roots = {
                other
                for other in scores
                if other.parent is best.parent
                and _get_signature(other) == _get_signature(best)
            }
        core = self._with_descendants(core_roots)
        return (
            core
            if self._is_named_content(best)
            else core - self._outskirts(core_roots, core)
        )

    def _like_core(self) -> set[Element]:
        """Return the elements in other containers with the same tag and class path as the main content.

        This recovers text that is split across containers, for example by an advert.
        """
        path_id_by_element, path_ids = {}, {}
        for element in self.page.elements:
            path = element.parent and path_id_by_element[
                element.parent.block
            ], _get_signature(element)
            path_id_by_element[element] = path_ids.setdefault(path, len(path_ids))
        core_roots = (
            element
            for element in self.core
            if element.parent and element.parent.block not in self.core
        )
        core_path_ids = {
            path_id_by_element[element]
            for element in core_roots
            if _get_classes(element)
        }
        return (
            self._with_descendants(
                {
                    element
                    for element, path_id in path_id_by_element.items()
                    if path_id in core_path_ids
                }
            )
            - self.core
        )

    def _outskirts(self, containers: set[Element], core: set[Element]) -> set[Element]:
        """Return the non-content elements before and after article paragraphs that have no wrapper of their own."""
        own_indices = [
            index
            for index, block in enumerate(self.prose)
            if self.containers[block.element] in containers
        ]
        first_block = next(block for block in self.page.blocks if block.element in core)
        n_paragraphs = sum(
            self.prose[index].element.tag == "p" for index in own_indices
        )
        if (
            n_paragraphs < 2
            or first_block is self.prose[own_indices[0]]
            or first_block.element.tag == "h1"
        ):
            return set()
        surrounding = {
            block.element
            for block in self.prose[: own_indices[0]]
            + self.prose[own_indices[-1] + 1 :]
        }
        candidates = (
            element
            for element in surrounding
            if self.containers[element].tag == "div" and element.tag != "h1"
        )
        return {
            element
            for element in candidates
            if not self._is_named_content(self.containers[element])
        }

    def _headline(self) -> Element | None:
        """Return the first ``h1`` in the main content, falling back to the last one before it."""
        elements = [block.element for block in self.prose]
        preceding = list(takewhile(lambda element: element not in self.core, elements))
        candidates = [*filter(self.core.__contains__, elements), *reversed(preceding)]
        return next((element for element in candidates if element.tag == "h1"), None)


def _get_classes(element: Element) -> tuple[str, ...]:
    return tuple(name for name in element.names.split() if name != element.id)


def _get_signature(element: Element) -> tuple[str, ...]:
    return element.tag, *_get_classes(element)


def _iter_self_and_ancestors(element: Element | None) -> Iterator[Element]:
    """Yield the element and its block-level ancestors."""
    while element:
        yield element
        element = element.parent and element.parent.block
