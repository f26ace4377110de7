"""Wrapper induction: infer union-free regular expressions over tags and text by aligning pages.

Based on Crescenzi, Mecca and Merialdo (2001). A page's token stream is a wrapper that matches only
that page. Aligning it with the next page generalises it at each mismatch: a part found in only one
page becomes optional, a recurring part becomes a repeated group, and text that differs becomes a
slot. Two wrappers can be aligned in the same way, so a host's pages can be merged in any grouping.
"""

import json
from bisect import bisect_left
from collections import defaultdict, deque
from collections.abc import Iterator
from dataclasses import dataclass, field

TEXT_TAG = "#text"

# Tags that make up body text. Unlike layout containers, two of these with the same label are
# treated as equivalent.
FLOW_TAGS = frozenset(
    f"{TEXT_TAG} p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd blockquote pre figure figcaption caption".split()
)
MAX_WITNESSES = 8

_MAX_SAME_LABEL_TERMS = 12
_PRUNE_THRESHOLD_TERMS = 1500
# A term is part of a template if it occurs once per this many pages, and at least twice overall.
_PAGES_PER_TEMPLATE_TERM = 64


@dataclass(slots=True, eq=False)
class Term:
    """A text node or an element with its ``children``, plus accumulated match statistics.

    ``joined`` means the term is in the same repeated group as the previous term. It has matched
    ``count`` times, covering ``texts`` text blocks and ``chars`` characters, of which ``linked`` were
    inside links. For text nodes, ``fixed`` holds the hashes of the text common to every page at this
    position, and ``witnesses`` identifies a few of those pages. In a single-page wrapper, ``blocks``
    holds the indices of the matched text blocks.
    """

    label: str
    children: list["Term"] = field(default_factory=list)
    optional: bool = False
    repeated: bool = False
    joined: bool = False
    count: int = 1
    texts: int = 0
    chars: int = 0
    linked: int = 0
    fixed: frozenset[int] = frozenset()
    witnesses: frozenset[int] = frozenset()
    blocks: list[int] = field(default_factory=list)

    @property
    def tag(self) -> str:
        """The tag name from the label, e.g. 'div' for 'div post wide'."""
        return self.label.partition(" ")[0]

    def walk(self) -> Iterator["Term"]:
        """Yield this term and its descendants in document order."""
        stack = [self]
        while stack:
            yield (term := stack.pop())
            stack += reversed(term.children)

    def expression(self) -> str:
        """Format the term as a regular expression, e.g. '<ul> (<li> #slot </li>)+ </ul>'."""
        if self.label == TEXT_TAG:
            return "#literal" if self.fixed and len(self.witnesses) > 1 else "#slot"
        groups: list[list[Term]] = []
        for child in self.children:
            if not (child.joined and groups):
                groups.append([])
            groups[-1].append(child)
        parts = [
            (
                _format_with_quantifier(group[0], group[0].optional)
                if len(group) == 1
                else f"({' '.join(_format_with_quantifier(member, True) for member in group)})+"
            )
            for group in groups
        ]
        return " ".join([f"<{self.label}>", *parts, f"</{self.tag}>"])

    def dumps(self) -> str:
        """Serialize the wrapper as a flat JSON list of terms, so any nesting depth can be loaded."""
        return json.dumps(
            [_serialize_term(term) for term in self.walk()], separators=(",", ":")
        )

    @classmethod
    def loads(cls, text: str) -> "Term":
        """Deserialize a wrapper from the JSON produced by ``dumps``."""
        stack = []
        for label, n_children, *scalars, fixed, witnesses in reversed(json.loads(text)):
            children = [stack.pop() for _ in range(n_children)]
            stack.append(
                cls(label, children, *scalars, frozenset(fixed), frozenset(witnesses))
            )
        return stack.pop()


# Pairs of merged terms whose children still need to be aligned.
_MergeQueue = deque[tuple[Term, Term]]


def generalize(term: Term, other: Term) -> None:
    """Update ``term`` in place to also match everything that ``other`` matches.

    ``other`` must have the same label and must not be reused afterwards.
    """
    _merge_term(term, other, pending := deque())
    _process_pending_merges(pending)


def align_terms(
    left: list[Term], right: list[Term]
) -> list[tuple[Term | None, Term | None]]:
    """Greedily pair same-label terms by similarity, preserving order. Unmatched terms pair with None."""
    indices_by_label = defaultdict(list)
    for i, term in enumerate(right):
        indices_by_label[term.label].append(i)
    if len(indices_by_label) == len(right) and list(indices_by_label) == [
        term.label for term in left
    ]:
        return list(zip(left, right))
    candidates = sorted(
        (-term_similarity(term, right[j]), i, j)
        for i, term in enumerate(left)
        for j in indices_by_label[term.label]
    )
    matches = [(-1, -1), (len(left), len(right))]
    for _, i, j in candidates:
        pos = bisect_left(matches, (i, j))
        if (
            matches[pos - 1][0] < i < matches[pos][0]
            and matches[pos - 1][1] < j < matches[pos][1]
        ):
            matches.insert(pos, (i, j))
    pairs = []
    for (prev_i, prev_j), (i, j) in zip(matches, matches[1:]):
        pairs += [(term, None) for term in left[prev_i + 1 : i]]
        pairs += [(None, term) for term in right[prev_j + 1 : j]]
        pairs += zip(left[i : i + 1], right[j : j + 1])
    return pairs


def term_similarity(term: Term, other: Term) -> float:
    """Score the similarity of two same-label terms by their children, text length and link density."""
    labels, other_labels = (
        {child.label for child in parent.children} for parent in (term, other)
    )
    shorter, longer = sorted((term.chars / term.count, other.chars / other.count))
    jaccard = len(labels & other_labels) / (len(labels | other_labels) or 1)
    return _has_same_shape(term, other) + jaccard + shorter / longer


def fold(terms: list[Term]) -> list[Term]:
    """Collapse recurring terms into repeated terms, or into repeated groups if not adjacent."""
    collapsed = _collapse_repeats(terms, pending := deque())
    _process_pending_merges(pending)
    return collapsed


def prune_wrapper(wrapper: Term) -> None:
    """Remove the least frequent terms from an oversized wrapper.

    In pruned regions, each page is evaluated on its own. Template terms are always retained, however
    many there are, so a wrapper grows with page size rather than page count.
    """
    counts = sorted((term.count for term in wrapper.walk()), reverse=True)
    if len(counts) > _PRUNE_THRESHOLD_TERMS:
        template_threshold = max(2, wrapper.count / _PAGES_PER_TEMPLATE_TERM)
        min_count = min(counts[_PRUNE_THRESHOLD_TERMS] + 1, template_threshold)
        for term in wrapper.walk():
            term.children = [
                child for child in term.children if child.count >= min_count
            ]


def _merge_term(term: Term, other: Term, pending: _MergeQueue) -> None:
    term.optional |= other.optional
    term.repeated |= other.repeated
    term.count += other.count
    term.texts += other.texts
    term.chars += other.chars
    term.linked += other.linked
    if term.label != TEXT_TAG:
        pending.append((term, other))
        return
    term.blocks += other.blocks
    term.fixed &= other.fixed
    if len(term.witnesses) < MAX_WITNESSES:
        term.witnesses |= other.witnesses


def _process_pending_merges(pending: _MergeQueue) -> None:
    """Align children breadth-first rather than recursively, since pages can nest arbitrarily deep."""
    while pending:
        term, other = pending.popleft()
        term.children = _merge_term_lists(term.children, other.children, pending)


def _collapse_repeats(terms: list[Term], pending: _MergeQueue) -> list[Term]:
    collapsed: list[Term] = []
    indices_by_label: dict[str, list[int]] = defaultdict(list)
    ungrouped: list[int] = []
    for term in terms:
        indices = indices_by_label[term.label]
        matches = (
            indices
            if term.tag in FLOW_TAGS
            else _find_repeated_containers(collapsed, indices, term)
        )
        if not matches:
            indices.append(len(collapsed))
            ungrouped.append(len(collapsed))
            collapsed.append(term)
            continue
        if len(matches) > 1:
            if ungrouped[-1] == indices.pop():
                ungrouped.pop()
            _merge_term(collapsed[-2], collapsed.pop(), pending)
        _merge_term(collapsed[matches[0]], term, pending)
        collapsed[matches[0]].repeated = True
        _group_terms_from(matches[0], collapsed, ungrouped)
    return collapsed


def _find_repeated_containers(
    terms: list[Term], label_indices: list[int], container: Term
) -> list[int]:
    """Return the indices of the terms that ``container`` repeats.

    Two similar containers may be a coincidence, so it takes three to establish a repeat.
    """
    matches = [
        index for index in label_indices if _has_same_shape(terms[index], container)
    ]
    if matches[-2:] == [len(terms) - 2, len(terms) - 1]:
        return matches[-2:]
    matches_previous = matches[-1:] == [len(terms) - 1]
    if len(matches) > 2 or (
        matches_previous and (container.repeated or terms[-1].repeated)
    ):
        return matches[-1:]
    if len(label_indices) >= _MAX_SAME_LABEL_TERMS:
        return [
            max(
                label_indices,
                key=lambda index: term_similarity(terms[index], container),
            )
        ]
    return []


def _has_same_shape(term: Term, other: Term) -> bool:
    """Return whether both terms start with the same tags and have similar link density."""
    if abs(term.linked / term.chars - other.linked / other.chars) > 0.5:
        return False
    while term.label == other.label and term.children and other.children:
        term, other = term.children[0], other.children[0]
    return term.label == other.label


def _merge_term_lists(
    left: list[Term], right: list[Term], pending: _MergeQueue
) -> list[Term]:
    merged: list[Term] = []
    prev_indices, ungrouped = [0, 0], []
    for pair in align_terms(left, right):
        group_starts = [
            prev_indices[side] for side, term in enumerate(pair) if term and term.joined
        ]
        prev_indices = [
            len(merged) if term else index for term, index in zip(pair, prev_indices)
        ]
        ungrouped.append(len(merged))
        merged.append(pair[0] or pair[1])
        if all(pair):
            _merge_term(*pair, pending)
        else:
            merged[-1].optional = True
        if group_starts:
            _group_terms_from(min(group_starts), merged, ungrouped)
    return (
        merged
        if len(merged) == len(left) == len(right)
        else _collapse_repeats(merged, pending)
    )


def _group_terms_from(start: int, terms: list[Term], ungrouped: list[int]) -> None:
    """Group all terms from index ``start`` onward. ``ungrouped`` holds the indices not yet joined."""
    while ungrouped[-1] > start:
        terms[ungrouped.pop()].joined = True


def _format_with_quantifier(term: Term, optional: bool) -> str:
    quantifier = ("", "?", "+", "*")[optional + 2 * term.repeated]
    return f"({term.expression()}){quantifier}" if quantifier else term.expression()


def _serialize_term(term: Term) -> list:
    flags = [term.optional, term.repeated, term.joined]
    evidence = [sorted(term.fixed), sorted(term.witnesses) if term.fixed else []]
    totals = [term.count, term.texts, term.chars, term.linked]
    return [term.label, len(term.children), *flags, *totals, *evidence]
