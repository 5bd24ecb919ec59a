"""Extract a page's article text using its site's wrapper.

The wrapper provides site-level statistics that a single page cannot: which text is static across
pages, which slots have a high link density, and where the variable text is concentrated.
"""

from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field

from xxhash import xxh64_intdigest

from matchmart.llm.markup import BOILERPLATE_PREFIX, TEXT, Node
from matchmart.llm.wrappers import FLOW_LABELS, REPEAT, match_page, members

MIN_TEMPLATE_PAGES = 3
MAX_LINK_DENSITY = 0.8
# Score multiplier for an element that contains the headline.
TITLE_WEIGHT = 3
# Score multiplier for an <article> element or an element inside <main>.
TAG_WEIGHT = 3
_PROSE_TAGS = {"p", "h1", "h2", "h3", "h4", "h5", "h6"}
# Headings and lists structure an article, so they are kept even if their text is a link or static.
_HEADING_TAGS = _PROSE_TAGS - {"p"}
_LIST_TAGS = {"ul", "ol", "dl", "table"}


@dataclass(slots=True, eq=False)
class _Part:
    """A page node, its matching wrapper rule, and its child parts."""

    node: Node
    rule: Node
    parent: "_Part | None" = None
    parts: list["_Part"] = field(default_factory=list)

    def all(self, should_descend: Callable[["_Part"], bool] = bool) -> list["_Part"]:
        """Return this subtree in document order, expanding parts that pass ``should_descend``."""
        visited, stack = [], [self]
        while stack:
            visited.append(part := stack.pop())
            if part.parts and should_descend(part):
                stack += part.parts[::-1]
        return visited


def iter_blocks_with_path_hash(page: Node) -> Iterator[tuple[Node, int]]:
    """Yield each text block with a 63-bit hash of its label path."""
    stack = [(page, 0)]
    while stack:
        node, path_hash = stack.pop()
        for child in node.children:
            if child.label == TEXT:
                yield child, path_hash
            else:
                stack.append(
                    (child, xxh64_intdigest(child.label.encode(), path_hash) >> 1)
                )


def extract_article(
    wrapper: Node,
    page: Node,
    static_counts: Mapping[int, int] | None = None,
    min_pages: int = MIN_TEMPLATE_PAGES,
) -> str:
    """Return the article's text blocks joined by spaces. Score ties go to the first candidate body.

    ``static_counts`` maps the hash of each site path whose text never changes to its block count.
    Static text is excluded from an article only if it has been seen at least ``min_pages`` times.
    """
    parts = _bind_wrapper(wrapper, page).all()
    blocks = iter_blocks_with_path_hash(page) if static_counts else ()
    counts = {
        node: static_counts[path_hash]
        for node, path_hash in blocks
        if path_hash in static_counts
    }
    _fill_missing_rules(parts, counts, wrapper.seen)
    outer_parts = parts[0].all(lambda part: part.node.tag != "main")
    main_parts = [
        descendant
        for part in outer_parts
        if part.node.tag == "main"
        for descendant in part.all()
    ]
    in_main = set(main_parts)
    # Score an <article> element as a single candidate, without descending into it.
    candidates = parts[0].all(lambda part: part.node.tag != "article")
    cache = {}
    body = max(
        candidates, key=lambda part: _score_candidate(part, part in in_main, cache)
    )
    bodies = (
        _find_story_parts(body)
        if body.node.tag == "article"
        else _with_continuation_siblings(body)
    )
    selected = (
        _with_title(bodies[0], main_parts if bodies[0] in in_main else parts, min_pages)
        + bodies[1:]
    )
    return " ".join(
        text
        for part in selected
        for text in _iter_content_blocks(part, body, min_pages)
    )


def _bind_wrapper(wrapper: Node, page: Node) -> _Part:
    """Match page nodes to wrapper rules, dropping boilerplate. An unmatched node is its own rule."""
    stack = [root := _Part(page, wrapper)]
    while stack:
        part = stack.pop()
        rule, node = part.rule, part.node
        part.parts = [
            _Part(child, child_rule or child, part)
            for child_rule, child in (
                zip(*[node.children] * 2) if rule is node else match_page(rule, node)
            )
            # Some sites wrap everything in a form, or in a layout that is named after its sidebar.
            if child.label[0] != BOILERPLATE_PREFIX
            or (2 * child.chars > page.chars and child.titled)
        ]
        stack += [child_part for child_part in part.parts if child_part.node.children]
    return root


def _fill_missing_rules(
    parts: list[_Part], counts: Mapping[Node, int], num_pages: int
) -> None:
    """Rebuild rules from the counts for static text, unmatched parts, and their ancestors."""
    rebuilt = set()
    for part in reversed(parts):
        node = part.node
        has_rule = part.rule is not node and part.rule.seen >= counts.get(node, 0)
        if has_rule and rebuilt.isdisjoint(part.parts):
            continue
        rebuilt.add(part)
        child_rules = [p.rule for p in part.parts]
        seen = num_pages if child_rules else counts.get(node, num_pages)
        is_static = (
            all(rule.digest is not None for rule in child_rules)
            if child_rules
            else node in counts
        )
        stats = seen, seen * node.chars, seen * node.link_chars
        part.rule = Node(
            node.label,
            _collect_child_rules(part),
            *stats,
            node.digest if is_static else None,
        )


def _collect_child_rules(part: _Part) -> list[Node]:
    """Return the children's distinct rules, wrapping those with a recurring label in ``REPEAT``."""
    label_counts = Counter(child.node.label for child in part.parts)
    label_counts.update(
        m.label for t in part.rule.children if t.label == REPEAT for m in t.children
    )
    rules = dict.fromkeys(child.rule for child in part.parts)
    return [
        Node(REPEAT, [rule]) if label_counts[rule.label] > 1 else rule for rule in rules
    ]


def _count_variable_chars(rule: Node, cache: dict[Node, float]) -> float:
    """Count characters outside links and boilerplate, giving static text a negligible weight."""
    for node in [] if rule in cache else reversed(list(rule.all())):
        if node.label == TEXT:
            is_static = node.digest is not None and node.seen > 1
            cache[node] = (node.chars - node.link_chars) * (0.001 if is_static else 1)
        else:
            cache[node] = sum(
                cache[child]
                for child in node.children
                if child.label[0] != BOILERPLATE_PREFIX
            )
    return cache[rule]


def _mean_paragraph_chars(rule: Node, cache: dict[Node, float]) -> float:
    """Return the variable character count of an element's own paragraphs, per occurrence."""
    paragraphs = (
        node
        for term in rule.children
        for node in members(term)
        if node.label[0] != BOILERPLATE_PREFIX
        and (
            node.tag in _PROSE_TAGS | FLOW_LABELS
            or (
                term.label == REPEAT
                and (node.tag == "section" or len(node.children) == 1)
            )
        )
    )
    return sum(_count_variable_chars(node, cache) for node in paragraphs) / rule.seen


def _score_candidate(
    part: _Part, in_main: bool, cache: dict[Node, float]
) -> tuple[float, int]:
    """Return the part's weighted variable text length, and the weight as a tiebreaker."""
    is_article = part.node.tag == "article"
    rule, has_title = part.rule, part.node.titled
    mean_chars = (
        _count_variable_chars(rule, cache) / rule.seen
        if is_article
        else _mean_paragraph_chars(rule, cache)
    )
    # An <article> containing the headline is a stronger signal, so it gets TAG_WEIGHT twice.
    weight = TITLE_WEIGHT**has_title * TAG_WEIGHT ** (
        in_main + is_article * (1 + has_title)
    )
    return mean_chars * weight, weight


def _find_story_parts(body: _Part) -> list[_Part]:
    """Return the <article> elements at the body's path, from its story's start up to the next story."""
    ancestors = [body]
    while ancestors[-1].parent:
        ancestors.append(ancestors[-1].parent)
    level = [ancestors.pop()]
    for ancestor in reversed(ancestors):
        level = [
            p
            for part in level
            for p in part.parts
            if p.node.label == ancestor.node.label
        ]
    stories = [[]]
    for part in level:
        if part.node.titled:
            stories.append([])
        if part is body or not _is_teaser(part):
            stories[-1].append(part)
    return next(story for story in stories if body in story)


def _is_teaser(part: _Part) -> bool:
    """Return whether the part starts with a link and does not contain the page's headline."""
    first_block = next(
        (descendant.node for descendant in part.all() if descendant.node.label == TEXT),
        part.node,
    )
    return (
        first_block.link_chars > MAX_LINK_DENSITY * first_block.chars
        and not part.node.titled
    )


def _with_continuation_siblings(body: _Part) -> list[_Part]:
    """Return the body and its siblings with the same label, e.g. when ads split an article."""
    if body.parent is None or "." not in body.node.label:
        return [body]
    return [part for part in body.parent.parts if part.node.label == body.node.label]


def _with_title(body: _Part, parts: list[_Part], min_pages: int) -> list[_Part]:
    """Prepend the last preceding headline to the body and, if they are siblings, the parts between."""
    preceding = parts[: parts.index(body)]
    headlines = (part for part in preceding if part.node.tag == "h1")
    titles = [
        part for part in headlines if not _is_template(part.rule, body.rule, min_pages)
    ]
    if not titles or body.node.titled or body in titles[-1].all():
        return [body]
    for parent in preceding:
        indices = [
            i for i, part in enumerate(parent.parts) if part in (titles[-1], body)
        ]
        if len(indices) == 2:
            return parent.parts[indices[0] : indices[1] + 1]
    return [titles[-1], body]


def _is_template(rule: Node, body_rule: Node, min_pages: int) -> bool:
    """Return whether the rule is short text that is static across many pages while the body varies."""
    return (
        rule.digest is not None
        and body_rule.digest is None
        and min(rule.seen, body_rule.seen) >= min_pages
        and 4 * rule.seen >= body_rule.seen
        and 2 * rule.chars < body_rule.chars
    )


def _iter_content_blocks(root: _Part, body: _Part, min_pages: int) -> Iterator[str]:
    """Yield text blocks, skipping template and menu text except in headings and content lists."""
    list_parts = set()
    for part in root.all():
        rule = part.rule
        parent_tag = part.parent and part.parent.node.tag
        is_template = _is_template(rule, body.rule, min_pages)
        is_list = part.node.tag in _LIST_TAGS and body.parent and not is_template
        if is_list or part.parent in list_parts:
            list_parts.add(part)
        if part.node.label == TEXT:
            is_menu = (
                rule.link_chars > MAX_LINK_DENSITY * rule.chars
                and parent_tag not in _PROSE_TAGS
            )
            if (
                part in list_parts
                or parent_tag in _HEADING_TAGS
                or not (is_menu or is_template)
            ):
                yield part.node.text
