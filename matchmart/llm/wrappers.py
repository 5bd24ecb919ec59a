"""Wrapper induction: infer a site's union-free regular expression (after Crescenzi et al., 2001).

A wrapper is initialised from one page and aligned with each remaining page, level by level. A text
mismatch becomes a slot. On a tag mismatch, the unmatched part joins a repeated group if it is
similar to a sibling, and becomes optional otherwise. Wrappers can be merged in the same way as
pages, so parts of a site can be learned independently.
"""

import heapq
import json
import zlib
from collections import defaultdict
from collections.abc import Generator, Iterator

from matchmart.llm.markup import PAGE, TEXT, Node

REPEAT = "+"
# Flow content elements, which are assumed to repeat even before two pages disagree on them.
FLOW_LABELS = {
    TEXT,
    *"p h2 h3 h4 h5 h6 ul ol li dl dt dd blockquote pre figure".split(),
}

# Number of preceding siblings to search for a repeated group.
MAX_PERIOD = 6
# Wrappers only model regular structure. All texts are also counted by path, without any limit.
MAX_SIBLINGS = 64
MAX_NODES = 2000

# Page nesting can exceed Python's recursion limit, so recursion is trampolined: each step is a
# generator that yields its recursive calls and is sent their results.
_Step = Generator["_Step", object, object]
_encode_json = json.JSONEncoder(check_circular=False, separators=(",", ":")).encode


def empty_wrapper() -> Node:
    """Return a wrapper with no pages merged into it."""
    return Node(PAGE, seen=0)


def merge_sample(wrapper: Node, sample: Node) -> None:
    """Generalise the wrapper in place to also match the sample, a page or another wrapper."""
    stack = [_merge_sample(wrapper, sample)]
    result = None
    while stack:
        try:
            stack.append(stack[-1].send(result))
            result = None
        except StopIteration as stop:
            stack.pop()
            result = stop.value


def _merge_sample(wrapper: Node, sample: Node) -> _Step:
    is_first = not wrapper.seen
    wrapper.digest = (
        sample.digest if is_first or wrapper.digest == sample.digest else None
    )
    wrapper.seen += sample.seen
    wrapper.chars += sample.chars
    wrapper.link_chars += sample.link_chars
    if not sample.children:
        return

    terms, last_index = wrapper.children, -1
    unmatched = {term for term in terms if term.label != REPEAT}
    inserted_after = defaultdict(list)
    for child, index in zip(sample.children, _align(terms, sample.children)):
        if index is None:
            inserted_after[last_index].append(copy := (yield _copy(child)))
            unmatched.add(copy)
            continue
        last_index = index
        unmatched.discard(terms[index])
        if REPEAT in (child.label, terms[index].label):
            terms[index] = yield _repeated([terms[index], child])
        else:
            yield _merge_sample(terms[index], child)
    if not unmatched:
        return

    merged = inserted_after[-1]
    for index, term in enumerate(terms):
        merged += [term, *inserted_after[index]]
    if is_first and len(merged) <= MAX_SIBLINGS:
        unmatched = {term for term in merged if term.tag in FLOW_LABELS}
    wrapper.children = yield _fold_repeats(merged, unmatched)


def match_page(wrapper: Node, page: Node) -> Iterator[tuple[Node | None, Node]]:
    """Yield ``(matching wrapper node or None, child)`` for each child of a page element."""
    for child, index in zip(page.children, _align(wrapper.children, page.children)):
        yield (
            None
            if index is None
            else _find_similar_node(members(wrapper.children[index]), child)
        ), child


def members(term: Node) -> list[Node]:
    """Return the nodes of a repeated group, or a single-item list for a plain node."""
    return term.children if term.label == REPEAT else [term]


def format_wrapper(node: Node) -> str:
    """Format a wrapper as a pattern, such as ``<ul>(<li>#slot</li>)+</ul>(<p>#fixed</p>)?``."""
    if node.label == TEXT:
        return "#slot" if node.digest is None else "#fixed"
    required_count = (
        max(child.seen for child in node.children)
        if node.label == REPEAT
        else node.seen
    )
    inner = "".join(
        (
            "{}" if term.label == REPEAT or term.seen >= required_count else "({})?"
        ).format(format_wrapper(term))
        for term in node.children
    )
    if node.label == REPEAT:
        return f"({inner})+"
    return inner if node.label == PAGE else f"<{node.label}>{inner}</{node.tag}>"


def prune(wrapper: Node) -> None:
    """Keep the ``MAX_NODES`` most frequent nodes, breaking ties in favour of the outermost."""
    retained, heap = set(), [(0, 0, 0, wrapper)]
    while heap and len(retained) < MAX_NODES:
        retained.add(node := heapq.heappop(heap)[-1])
        for index, child in enumerate(
            m for term in node.children for m in members(term)
        ):
            heapq.heappush(heap, (-child.seen, len(retained), index, child))
    for node in reversed(list(wrapper.all())):
        node.children = [
            term for term in node.children if not retained.isdisjoint(members(term))
        ]


def to_bytes(wrapper: Node) -> bytes:
    """Serialize a wrapper, or a page without its texts, to compressed JSON."""
    nodes = [
        (
            node.label,
            len(node.children),
            node.seen,
            node.chars,
            node.link_chars,
            node.digest,
        )
        for node in wrapper.all()
    ]
    return zlib.compress(_encode_json(nodes).encode(), level=1)


def from_bytes(data: bytes) -> Node:
    """Deserialize the output of ``to_bytes``."""
    stack = []
    for label, n_children, *fields in reversed(json.loads(zlib.decompress(data))):
        stack.append(Node(label, [stack.pop() for _ in range(n_children)], *fields))
    return stack[0]


def _copy(sample: Node) -> _Step:
    copy = Node(sample.label, seen=0)
    if sample.label == REPEAT:
        return (yield _repeated([copy, sample]))
    yield _merge_sample(copy, sample)
    return copy


def _repeated(terms: list[Node]) -> _Step:
    """Merge the terms into one repeated group, reusing and mutating the first term's nodes."""
    group = Node(REPEAT, members(terms[0]))
    for node in (node for term in terms[1:] for node in members(term)):
        similar_node = _find_similar_node(group.children, node)
        if similar_node:
            yield _merge_sample(similar_node, node)
        elif len(group.children) < MAX_SIBLINGS:
            group.children.append((yield _copy(node)))
    return group


def _fold_repeats(terms: list[Node], unmatched: set[Node]) -> _Step:
    """Collapse adjacent similar sequences into repeated groups, unless both always matched.

    Flow content has no fixed order, so only the first term of such a sequence is compared.
    """
    folded = []
    for index, term in enumerate(terms):
        for period, previous in enumerate(reversed(folded[-MAX_PERIOD:]), 1):
            is_irregular = any(
                t in unmatched or t.label == REPEAT for t in (previous, term)
            )
            n_compared = (
                1 if any(node.tag in FLOW_LABELS for node in members(term)) else period
            )
            pairs = zip(folded[-period:], terms[index : index + n_compared])
            if (
                is_irregular
                and sum(_similarity(*pair) > 0 for pair in pairs) == n_compared
            ):
                folded[-period:] = [(yield _repeated([*folded[-period:], term]))]
                break
        else:
            folded.append(term)
    rare_terms = set(
        sorted(folded, key=lambda t: -max(m.seen for m in members(t)))[MAX_SIBLINGS:]
    )
    return [term for term in folded if term not in rare_terms]


def _child_labels(node: Node) -> set[str]:
    return {member.label for child in node.children for member in members(child)}


def _find_similar_node(nodes: list[Node], sample: Node) -> Node | None:
    """Return the first node with the sample's label.

    Generic ``div`` and ``td`` containers must also have a child label in common with the sample.
    """
    for node in nodes:
        if node.label == sample.label and (
            node.label not in ("div", "td")
            or _child_labels(node) & _child_labels(sample)
        ):
            return node
    return None


def _similarity(term: Node, sample: Node) -> float:
    """Score two terms by text, link density and length, or return 0 if they cannot match."""
    for node in members(sample):
        if similar_node := _find_similar_node(members(term), node):
            shorter, longer = sorted(
                (similar_node.chars / similar_node.seen, node.chars / node.seen)
            )
            link_density_diff = abs(
                similar_node.link_chars / similar_node.chars
                - node.link_chars / node.chars
            )
            return (
                2
                + (similar_node.digest == node.digest)
                - link_density_diff
                + shorter / longer
            )
    return 0


def _align(terms: list[Node], samples: list[Node]) -> list[int | None]:
    """Return each sample's term index, or None. Only repeated groups can match several samples."""
    if not terms:
        return [None] * len(samples)
    if len(terms) == len(samples) == 1 and terms[0].label == samples[0].label == TEXT:
        return [0]
    label_indices = [
        (node.label, index)
        for index, term in enumerate(terms)
        for node in members(term)
    ]
    index_by_label = dict(label_indices)
    indices = [index_by_label.get(sample.label) for sample in samples]
    is_unambiguous = len(index_by_label) == len(
        label_indices
    ) and index_by_label.keys().isdisjoint(("div", "td"))
    if is_unambiguous and None not in indices:
        adjacent_pairs = zip(indices, indices[1:])
        if all(
            a < b or (a == b and terms[a].label == REPEAT) for a, b in adjacent_pairs
        ):
            return indices
    return _best_alignment(terms, samples)


def _best_alignment(terms: list[Node], samples: list[Node]) -> list[int | None]:
    # DP state per prefix of terms: the best total similarity and a linked list of its matches.
    best = [(0.0, None)] * (len(terms) + 1)
    for sample_index, sample in enumerate(samples):
        row = best[:1]
        for term_index, term in enumerate(terms):
            choice = max(row[-1], best[term_index + 1], key=lambda option: option[0])
            total, backpointer = best[term_index + (term.label == REPEAT)]
            if (gain := _similarity(term, sample)) and total + gain > choice[0]:
                choice = total + gain, (sample_index, term_index, backpointer)
            row.append(choice)
        best = row
    indices = [None] * len(samples)
    backpointer = best[-1][1]
    while backpointer:
        sample_index, indices[sample_index], backpointer = backpointer
    return indices
