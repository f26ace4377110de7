"""Main content extraction: identify the wrapper slots that contain the article.

Each page is aligned with its host's wrapper. Text that is literal in the wrapper is template text,
and containers that repeat as records are comments or teasers. The article is the region around the
slots with the most prose across the host.

Tags, classes and ids are also used, and are the only signal for single-page hosts. Authors often
name sections after their topic, so a name such as 'side-effects' is ambiguous and is resolved using
the wrapper: the container is kept if its text varies across pages and the name is not a class in
the host's template.
"""

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

from fleetloom.llm.html_tokens import (
    HEADING_TAGS,
    HIDDEN_MARKER,
    Page,
    strip_element_id,
)
from fleetloom.llm.wrappers import (
    FLOW_TAGS,
    MAX_WITNESSES,
    TEXT_TAG,
    Term,
    align_terms,
    term_similarity,
)

# Tags, and words in class names, ids and roles, that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside dialog footer form menu nav noscript template".split()
)
_BOILERPLATE_WORDS = frozenset("""
    ad adbox ads adsense adslot banner complementary consent contentinfo copyright disqus gdpr login
    masthead modal nav notice pager pagination popup promo sidenav signup subscribe toolbar topbar
    topnav
    """.split())
# Stems that indicate boilerplate even inside a longer word.
_BOILERPLATE_STEM_PATTERN = re.compile(
    "advert|breadcrumb|comment(?!ary)|cookie|footer|menu|navbar|navigation|newsletter"
    "|sidebar|sponsor"
)
# Words that are equally likely to indicate boilerplate or an article's topic.
_AMBIGUOUS_WORDS = frozenset("""
    alert dialog discussion foot rail recommended related replies reply respond responses search
    share sharing side social trending widget
    """.split())
_HEADER_WORDS = frozenset(["header", "head", "hdr"])
_ARTICLE_WORDS = frozenset("article body content entry main post story".split())
# Modifier classes such as 'has-sidebar' or 'tag-cookies' do not describe the element's own role.
_MODIFIER_CLASS_PATTERN = re.compile(r"(?<!\S)(?:has|with|no|is|tag|category)[-_]\S*")
_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+(?![a-z]*\d[a-z])|[A-Z]+(?![a-z])")

# Text prefixes and container names that identify bylines.
_BYLINE_PATTERN = re.compile(
    r"(?i)(?:by|von|par|por|posted|published|updated|written)\b"
)
_BYLINE_WORDS = frozenset("author byline date dateline meta".split())
_MIN_LEAD_WORDS = 8

_TABLE_TAGS = frozenset(["caption", "tr", "th", "td", TEXT_TAG])
_LIST_TAGS = frozenset(["ul", "ol", "dl"])
_MAX_LINK_DENSITY = 0.7
# Minimum number of distinct pages that must match before a slot's entire text counts as literal.
_MIN_SUPPORT_PAGES = 3
# A container is part of the host's template if its average occurrences per page exceed this.
_TEMPLATE_THRESHOLD = 0.25


def extract_article_blocks(page: Page, wrapper: Term | None) -> list[str]:
    """Return the text blocks of the page's article in document order."""
    parts = _collect_content_parts(page, wrapper or page.wrapper)
    titles = [part for part in parts if part.tag == "h1" and part.prose]
    candidates = [
        part
        for part in _find_article_landmark(parts).walk()
        if part.is_box and part.own_prose()
    ]
    if not candidates:
        return []
    first_title_index = min(
        (index for title in titles for index in title.numbers()), default=0
    )
    title_parents = {title.parent for title in titles if not title.in_header} - {
        parts[0]
    }
    body = max(
        candidates,
        key=lambda part: _score_body_candidate(part, first_title_index, title_parents),
    )
    indices = sorted(_filter_region_blocks(_find_article_region(body), body))
    indices = _find_preceding_title(body, indices, titles, parts) + indices
    template_indices = {index for part in parts for index in part.literals}
    while indices and indices[-1] in template_indices:
        indices.pop()
    return [page.blocks[index].text for index in indices]


class _Part:
    """A page term paired with ``known``, its match in the wrapper of a host with ``pages`` pages.

    ``prose`` counts the characters in non-template blocks with low link density. ``links`` counts
    those in standalone links, as opposed to sentences that contain a link.
    """

    def __init__(self, page: Page, term: Term, known: Term, parent: "_Part | None"):
        self.term = term
        self.known = known
        self.parent = parent
        self.tag = term.tag
        self.pages = parent.pages if parent else known.count
        self.in_data_table = _is_data_table(term) or bool(
            parent and parent.in_data_table
        )
        self.is_box = self.tag not in FLOW_TAGS and not self.in_data_table
        self.in_article = bool(
            parent and (parent.in_article or parent.tag == "article")
        )
        self.in_header = bool(parent and parent.in_header) or _is_header(
            term, page.wrapper
        )
        self.in_heading = self.tag in HEADING_TAGS or bool(parent and parent.in_heading)
        self.frames_article = _has_boilerplate_label(
            term.label
        ) and _is_article_container(term, page.wrapper)
        self.in_record, self.has_title = False, self.tag == "h1"
        self.children: list[_Part] = []
        self.literals, self.own_numbers = set(), []
        self.prose = self.links = self.record_prose = self.last_number = 0
        if term.label == TEXT_TAG:
            self._judge_blocks(page)

    def _judge_blocks(self, page: Page) -> None:
        blocks = {index: page.blocks[index] for index in self.term.blocks}
        fixed_indices = {
            index for index, block in blocks.items() if block.key in self.known.fixed
        }
        min_support = (
            _MIN_SUPPORT_PAGES if len(fixed_indices) == len(blocks) else MAX_WITNESSES
        )
        self.literals = (
            fixed_indices if len(self.known.witnesses) >= min_support else set()
        )
        in_paragraph = self.parent.tag == "p"
        for index, block in blocks.items():
            if self.in_header and not (self.in_heading or self._is_lead(block.text)):
                continue
            is_variable = index not in self.literals
            is_link_dense = block.linked > _MAX_LINK_DENSITY
            is_link = block.linked == 1 or (is_link_dense and not in_paragraph)
            self.prose += len(block.text) * (is_variable and not is_link_dense)
            self.links += len(block.text) * is_link
            # Links in an article paragraph or list are dropped only if their whole container is.
            if (
                self.in_heading
                or is_variable
                and (not is_link or self._is_running_text())
            ):
                self.own_numbers.append(index)
        self.last_number = max(self.own_numbers, default=0)

    def _is_lead(self, text: str) -> bool:
        """Return whether header text is the article's lead rather than a byline or tagline."""
        is_byline = (
            _BYLINE_PATTERN.match(text)
            or _words(self.parent.term.label) & _BYLINE_WORDS
        )
        is_sentence = (
            text.endswith((".", "!", "?")) or len(text.split()) >= _MIN_LEAD_WORDS
        )
        return self.in_article and is_sentence and not is_byline

    def _is_running_text(self) -> bool:
        return self.parent.tag == "li" or (self.in_article and not self.parent.is_box)

    def sum_up(self) -> None:
        """Drop boilerplate children and aggregate the statistics of the rest."""
        self.children = [child for child in self.children if not child._is_furniture()]
        for child in self.children:
            self.prose += child.prose
            self.links += child.links
            self.has_title |= child.has_title
            self.last_number = max(self.last_number, child.last_number)
            self.record_prose = max(self.record_prose, child.record_prose)
        if self.is_record:
            self.record_prose = self.prose

    def _is_furniture(self) -> bool:
        label = self.term.label
        if not _has_boilerplate_label(label) or self.frames_article:
            return False
        if (
            2 * self.prose <= self.term.chars - self._heading_chars()
            or self.holds_records
        ):
            return True
        is_page_specific = self.known.count <= _TEMPLATE_THRESHOLD * self.pages
        if _is_marked(label):
            return not (
                is_page_specific
                and self._heading_chars()
                and "comment" not in label.lower()
            )
        if self.tag == "section" or (
            is_page_specific and (self.in_article or self._heading_chars())
        ):
            return False
        return not self.in_article or _has_boilerplate_label(strip_element_id(label))

    def _heading_chars(self) -> int:
        first_child = self.term.children[0]
        return first_child.chars * (first_child.tag in HEADING_TAGS)

    def walk(self) -> Iterator["_Part"]:
        stack = [self]
        while stack:
            yield (part := stack.pop())
            stack += reversed(part.children)

    def lineage(self) -> Iterator["_Part"]:
        """Yield this part, then its ancestors up to the root."""
        part = self
        while part:
            yield part
            part = part.parent

    def numbers(self) -> list[int]:
        """Return the indices of the candidate article blocks in this subtree."""
        return [index for part in self.walk() for index in part.own_numbers]

    @property
    def is_paragraph(self) -> bool:
        """Whether this part is body text or a container used as a paragraph."""
        if self.is_box:
            return self.known.repeated and self.known.texts == self.known.count
        return not self.holds_records

    @property
    def is_record(self) -> bool:
        """Whether this part is a repeated multi-slot record (e.g. a comment, but not a section)."""
        if not (self.known.repeated and self.known.texts > self.known.count):
            return False
        is_item = self.tag in ("div", "article") or (
            self.tag == "li" and any(child.is_box for child in self.children)
        )
        # Outside the article, a minor heading is just as likely to be a commenter's name.
        section_headings = (
            HEADING_TAGS
            if self.in_article and self.tag != "article"
            else ("h1", "h2", "h3")
        )
        return is_item and self.term.children[0].tag not in section_headings

    @property
    def holds_records(self) -> bool:
        """Whether most of this part's prose is in records."""
        return 2 * self.record_prose > self.prose

    @property
    def holds_links(self) -> bool:
        """Whether this part is a container or list that consists mostly of links."""
        return (
            self.is_box or self.tag in _LIST_TAGS
        ) and 2 * self.links > self.term.chars

    def own_prose(self) -> float:
        """Return direct-child prose length per occurrence on this page, plus the host average."""
        paragraphs = [
            child for child in self.children if child.prose and child.is_paragraph
        ]
        host_mean = (
            sum(child.known.chars - child.known.linked for child in paragraphs)
            / self.known.count
        )
        return sum(child.prose for child in paragraphs) / self.term.count + host_mean


def _collect_content_parts(page: Page, wrapper: Term) -> list[_Part]:
    """Return the page's non-boilerplate parts in document order, starting with the root."""
    all_parts = [_Part(page, page.wrapper, wrapper, None)]
    for part in all_parts:
        for child, match in _match_children(part.term, part.known):
            if not _is_definite_boilerplate(child) or _is_article_container(
                child, page.wrapper
            ):
                part.children.append(_Part(page, child, match, part))
        all_parts += part.children
    for part in reversed(all_parts):
        if part.children:
            part.sum_up()
    parts = list(all_parts[0].walk())
    for part in parts[1:]:
        part.in_record = part.parent.in_record or part.is_record
    return parts


def _match_children(term: Term, known: Term) -> Iterator[tuple[Term, Term]]:
    """Pair each child with its matching wrapper term, or with itself if there is no match."""
    terms_by_label = defaultdict(list)
    for child, match in (
        align_terms(term.children, known.children) if term.children else ()
    ):
        if child and not match:
            for candidate in () if terms_by_label else known.children:
                terms_by_label[candidate.label].append(candidate)
            match = max(
                terms_by_label[child.label],
                key=lambda t: term_similarity(child, t),
                default=child,
            )
        if child:
            yield child, match


def _find_article_landmark(parts: list[_Part]) -> _Part:
    """Return the best ``<article>`` or ``<main>`` element, falling back to the page root."""
    articles = [part for part in parts if part.tag == "article"]
    titled_articles = [part for part in articles if part.has_title]
    single_article = [
        part for part in articles if len(articles) == 1 and not part.known.repeated
    ]
    mains = [part for part in parts if part.tag == "main"]
    return max(
        titled_articles or single_article or mains or parts[:1],
        key=lambda part: part.prose,
    )


def _score_body_candidate(
    candidate: _Part, first_title_index: int, title_parents: set[_Part]
) -> float:
    """Score how likely a container is to be the article body."""
    score = candidate.own_prose()
    context = [candidate, candidate.parent or candidate]
    score *= 1 - candidate.term.linked / candidate.term.chars
    score *= min(1.0, candidate.known.count / candidate.pages) ** 0.25
    if candidate.in_record:
        score /= 5
    if any(_words(part.term.label) & _ARTICLE_WORDS for part in context):
        score *= 2
    if candidate.last_number < first_title_index:
        score /= 5
    if title_parents.intersection(context):
        score *= 4
    return score


def _find_article_region(body: _Part) -> list[_Part]:
    """Return the enclosing ``<article>``, or else the body and the siblings that continue it."""
    for part in body.lineage():
        if part.tag == "article":
            return [part]
    while body.parent and body.parent.parent and len(body.parent.term.children) == 1:
        body = body.parent
    if not body.parent:
        return [body]
    siblings = body.parent.children
    if body.parent.parent and any(part.tag == "h1" for part in siblings):
        return [
            part
            for part in siblings
            if not part.is_box or part.term.label == body.term.label
        ]
    is_named = body.tag == "section" or body.term.label != body.tag
    return [
        part
        for part in siblings
        if part is body or is_named and part.term.label == body.term.label
    ]


def _filter_region_blocks(region: list[_Part], body: _Part) -> list[int]:
    """Return the region's block indices, excluding link containers and trailing records."""
    body_path, indices = set(body.lineage()), []
    stack = [part for part in region if part in body_path or not part.holds_records]
    while stack:
        part = stack.pop()
        if part in body_path:
            content = {
                child
                for child in part.children
                if child.is_paragraph or child in body_path
            }
            end = max(
                (child.last_number for child in content if not child.holds_links),
                default=-1,
            )
            stack += [
                child
                for child in part.children
                if child in content
                or not (child.holds_records and min(child.numbers()) > end)
            ]
        elif not part.holds_links:
            indices += part.own_numbers
            stack += part.children
    return indices


def _find_preceding_title(
    body: _Part, indices: list[int], titles: list[_Part], parts: list[_Part]
) -> list[int]:
    """Return a list with the title's block index if it precedes the region, else an empty list."""
    if not indices or set(indices).intersection(
        i for title in titles for i in title.numbers()
    ):
        return []
    headings = {
        i: part
        for part in parts
        if part.tag in HEADING_TAGS and part.prose
        for i in part.numbers()
    }
    if indices[0] in headings:
        return []
    body_path = set(body.lineage())
    for index in sorted((i for i in headings if i < indices[0]), reverse=True):
        heading = headings[index]
        common_ancestor = next(part for part in heading.lineage() if part in body_path)
        is_site_name = heading.in_header and not common_ancestor.parent
        if not is_site_name and (
            heading.tag == "h1" or (common_ancestor.parent and index == indices[0] - 1)
        ):
            return [index]
    return []


def _is_definite_boilerplate(term: Term) -> bool:
    """Return whether the term is boilerplate regardless of host-level evidence."""
    if term.tag in _BOILERPLATE_TAGS or term.label.endswith(HIDDEN_MARKER):
        return True
    return _is_marked(term.label) and term.children[0].tag not in HEADING_TAGS


def _is_header(term: Term, root: Term) -> bool:
    has_header_label = not _HEADER_WORDS.isdisjoint(_words(term.label))
    return term.tag == "header" or (
        has_header_label and not _is_article_container(term, root)
    )


def _is_article_container(term: Term, root: Term) -> bool:
    """Return whether the term wraps the article regardless of its label, e.g. a full-page form."""
    tags = {node.tag for node in term.walk()}
    has_most_text = 2 * (term.chars - term.linked) > root.chars - root.linked
    return "main" in tags or ("h1" in tags and (has_most_text or term.tag == "article"))


def _is_data_table(term: Term) -> bool:
    """Return whether the term is a data table (one text block per cell), not a layout table."""
    return term.tag == "table" and all(
        node.tag in _TABLE_TAGS and (node.tag == "tr" or node.texts == node.count)
        for child in term.children
        for node in child.walk()
    )


@lru_cache(maxsize=4096)
def _is_marked(label: str) -> bool:
    return any(
        word in _BOILERPLATE_WORDS or _BOILERPLATE_STEM_PATTERN.search(word)
        for word in _words(label)
    )


@lru_cache(maxsize=4096)
def _has_boilerplate_label(label: str) -> bool:
    return _is_marked(label) or not _AMBIGUOUS_WORDS.isdisjoint(_words(label))


@lru_cache(maxsize=4096)
def _words(label: str) -> frozenset[str]:
    return frozenset(
        word.lower()
        for word in _WORD_PATTERN.findall(_MODIFIER_CLASS_PATTERN.sub("", label))
    )
