"""Block features for the content extraction model: DOM ancestors, text and page position."""

import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise

from lading.llm.html_blocks import Block, Element

# How two consecutive blocks are related: same container, nested containers, or neither.
EDGE_KINDS = 3

# Element roles implied by landmark tags and by common words in class, id and role attributes.
# The "furniture" role denotes boilerplate.
_TAG_ROLES = {
    "content": "article main",
    "heading": "header",
    "furniture": "nav aside footer form menu dialog button label",
}
_WORD_ROLES = {
    "furniture": (
        "nav navbar navigation menu breadcrumb breadcrumbs crumbs pagination pager toolbar topbar"
        " masthead banner footer foot contentinfo copyright legal sidebar side aside rail widget"
        " complementary related recommended popular trending share sharing social tags ad ads adv"
        " advert adverts advertisement adsense sponsor sponsored promo cookie cookies consent gdpr"
        " notice alert popup modal overlay dialog newsletter subscribe signup login search form"
        " comment comments reply replies discussion respond responses"
    ),
    "heading": "header head",
    "content": "article main content post entry story text prose",
}
_ROLE_OF_TAG = {tag: role for role, tags in _TAG_ROLES.items() for tag in tags.split()}
_ROLE_WORDS = {role: set(words.split()) for role, words in _WORD_ROLES.items()}

# Tags that structure a single body of text, as opposed to page layout containers.
_TEXT_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd blockquote pre figure figcaption caption"
    " table thead tbody tr th td".split()
)
_NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_SENTENCE_ENDS = tuple('.!?…。"”')
_PROSE_CHARS = 40


@dataclass(slots=True, eq=False)
class _Place:
    """A DOM node with its subtree statistics and the context inherited from its ancestors.

    A *story* is an innermost element that contains both a title and prose.
    """

    tag: str
    role: str | None
    parent: "_Place | None"

    blocks: int = 0
    prose: int = 0
    free_prose: int = 0  # Prose length excluding boilerplate.
    holds_title: bool = False
    holds_titled_content: bool = False
    holds_story: bool = False
    is_story: bool = False

    container: "_Place | None" = None
    story: "_Place | None" = None
    tags: frozenset[str] = frozenset()
    roles: frozenset[str] = frozenset()
    nearest_role: str = "none"


def extract_block_features(blocks: list[Block]) -> tuple[list[list[str]], list[int]]:
    """Return each block's feature names and the kind of edge from the previous block."""
    nodes = _compute_block_contexts(blocks)
    non_boilerplate = [
        (b, n) for b, n in zip(blocks, nodes) if "furniture" not in n.roles
    ]
    prose_by_container = Counter()
    prose_by_tag = Counter()
    for block, node in non_boilerplate:
        prose_by_container[node.container] += _prose(block)
        prose_by_tag[node.tag] += _prose(block)
    total = prose_by_container.total() + 1
    max_prose = max(prose_by_container.values(), default=0)
    title_containers = {node.container for node in nodes if node.tag == "h1"}
    has_content_role = any(node.nearest_role == "content" for node in nodes)
    has_article = any("article" in node.tags for _, node in non_boilerplate)
    has_story = any(
        node.story and 2 * node.story.free_prose >= total for _, node in non_boilerplate
    )

    features, title_seen = [], False
    for block, node in zip(blocks, nodes):
        text = block.text
        tag = node.tag
        container = node.container
        story = node.story
        title_seen = title_seen or tag == "h1"
        link_density_bin = min(-(-3 * block.link_chars // len(text)), 3)
        is_boilerplate = "furniture" in node.roles
        is_content = node.nearest_role == "content" and not is_boilerplate
        story_share_bin = (
            3 * story.free_prose // total if story and not is_boilerplate else None
        )
        is_prose_tag = tag in _TEXT_TAGS or 2 * prose_by_tag[tag] >= total
        features.append(
            [
                "bias",
                *_ancestor_features(node.tags, node.roles),
                f"tag={tag}",
                f"tag={tag},clear={is_content}",
                f"usual={is_prose_tag},in_body={container.tag == 'body'}",
                f"nearest={node.nearest_role},marked={has_content_role},furniture={is_boilerplate}",
                f"article={'article' in node.tags},exists={has_article}",
                f"length={min(len(text).bit_length(), 10)},clear={is_content}",
                f"links={link_density_bin},clear={is_content}",
                f"sentence={text.endswith(_SENTENCE_ENDS)},clear={is_content}",
                f"copyright={text.startswith('©')},clear={is_content}",
                f"prose={4 * prose_by_container[container] // total},most={0 < prose_by_container[container] == max_prose}",
                f"titled={container in title_containers},after_title={title_seen},exists={bool(title_containers)}",
                f"story={story_share_bin},directly={story is container},exists={has_story}",
            ]
        )
    edges = [
        _edge_kind(a.container, b.container) for a, b in pairwise(nodes[:1] + nodes)
    ]
    return features, edges


def _prose(block: Block) -> int:
    is_title = block.element.tag == "h1"
    return 0 if is_title else max(len(block.text) - block.link_chars - _PROSE_CHARS, 0)


def _compute_block_contexts(blocks: list[Block]) -> list[_Place]:
    """Compute each block's DOM context in one bottom-up pass and one top-down pass."""
    nodes: dict[Element, _Place] = {}  # Parents are inserted before their children.
    for block in blocks:
        unvisited, element = [], block.element
        while element is not None and element not in nodes:
            unvisited.append(element)
            element = element.parent
        for element in reversed(unvisited):
            nodes[element] = _Place(
                element.tag, _infer_role(element), nodes.get(element.parent)
            )
        node = nodes[block.element]
        node.blocks += 1
        node.prose = node.free_prose = node.prose + _prose(block)
        node.holds_title = node.tag == "h1" and not block.link_chars
    page_prose = sum(node.prose for node in nodes.values())
    for node in reversed(nodes.values()):
        _propagate_up(node, page_prose)
    for node in nodes.values():
        _propagate_down(node)
    return [nodes[block.element] for block in blocks]


def _propagate_up(node: _Place, page_prose: int) -> None:
    # An element with titled content and most of the prose is a page wrapper, even if its name
    # suggests boilerplate.
    if (
        node.role == "furniture"
        and node.holds_titled_content
        and 2 * node.prose > page_prose
    ):
        node.role = None
    node.is_story = node.holds_title and node.free_prose > 0 and not node.holds_story
    if parent := node.parent:
        parent.blocks += node.blocks
        parent.prose += node.prose
        if node.role != "furniture":
            is_titled_content = node.role == "content" and node.holds_title
            parent.free_prose += node.free_prose
            parent.holds_title |= node.holds_title
            parent.holds_titled_content |= (
                node.holds_titled_content or is_titled_content
            )
            parent.holds_story |= node.holds_story or node.is_story


def _propagate_down(node: _Place) -> None:
    parent = node.parent or _Place("", None, None, container=node)
    # Treat a single-block wrapper with no role like a paragraph rather than a layout container.
    is_single_block_wrapper = (
        node.blocks == 1 and not node.role and parent.tag != "body"
    )
    is_text = node.tag in _TEXT_TAGS or is_single_block_wrapper
    # A table cell with multiple blocks is a layout container, like a div.
    is_layout_cell = node.tag == "td" and node.blocks > 1
    node.container = parent.container if is_text and not is_layout_cell else node
    node.story = node if node.is_story else parent.story
    is_semantic_tag = node.tag in _ROLE_OF_TAG or node.tag in _TEXT_TAGS
    node.tags = parent.tags | {node.tag} if is_semantic_tag else parent.tags
    node.roles = parent.roles | {node.role} if node.role else parent.roles
    node.nearest_role = node.role or parent.nearest_role


def _infer_role(element: Element) -> str | None:
    tag_role = _ROLE_OF_TAG.get(element.tag)
    if (
        not element.attributes
        or tag_role == "furniture"
        or element.tag in ("html", "body")
    ):
        return tag_role
    attribute_text = " ".join(
        element.attributes.get(name, "") for name in ("class", "id", "role")
    )
    words = {word.lower() for word in _NAME_WORDS.findall(attribute_text)}
    # "has-sidebar" or "with-comments" describes a wrapper, not the sidebar or the comments.
    if not words.isdisjoint(("has", "with", "no")):
        return tag_role
    return next(
        (role for role, keywords in _ROLE_WORDS.items() if words & keywords), tag_role
    )


@lru_cache(maxsize=4096)
def _ancestor_features(tags: frozenset[str], roles: frozenset[str]) -> list[str]:
    return [*(f"in={tag}" for tag in sorted(tags)), f"roles={'+'.join(sorted(roles))}"]


def _edge_kind(previous: _Place, current: _Place) -> int:
    if previous is current:
        return 0
    return 1 if previous.parent is current or current.parent is previous else 2
