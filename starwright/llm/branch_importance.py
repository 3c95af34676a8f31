"""Prune boilerplate branches from a page layout tree using site-level node statistics."""

from dataclasses import dataclass, field

from starwright.llm.page_tree import Role

# The more styles a node has, the more its own entropy is weighted relative to its descendants'.
_ATTENUATION = 0.9
# Text that never varies still gets a small weight, in case a site has no other content.
_MIN_CONTENT_IMPORTANCE = 0.02
# Score multiplier for a branch containing the title, or a main or article element. Also the weight
# of standalone paragraphs relative to containers.
_LANDMARK_WEIGHT = 4
# A branch leads to the main content if it scores at least this many times the rest of its region.
_DOMINANCE_RATIO = 2
# A list is treated as a menu if its site-wide link density exceeds this threshold.
_MENU_LINK_DENSITY = 0.9

_TEXT_ROLES = (Role.PROSE, Role.TITLE)


@dataclass(slots=True)
class Branch:
    """A node with site-level statistics; `chars` is its own text length averaged over `pages`."""

    parent: int
    role: int
    pages: int
    styles: int
    style_importance: float
    content_importance: float
    chars: float
    link_chars: float

    children: list["Branch"] = field(default_factory=list)
    landmarks: set[int] = field(default_factory=set)
    all_chars: float = 0.0
    size: float = 0.0
    linked: float = 0.0
    information: float = 0.0
    importance: float = 0.0
    kept: bool = True

    def pull(self) -> float:
        """Score how likely the branch is to contain the main content."""
        landmark_count = (Role.TITLE in self.landmarks) + bool(
            self.landmarks - {Role.TITLE}
        )
        return (self.information + landmark_count) * _LANDMARK_WEIGHT**landmark_count

    def is_plain_text(self) -> bool:
        """Return whether this is a heading, or a non-menu paragraph or list with no CSS class."""
        is_menu = self.children and self.linked > _MENU_LINK_DENSITY * self.size
        return self.role in _TEXT_ROLES and (
            not is_menu or Role.TITLE in self.landmarks
        )


def _drop_boilerplate(branches: list[Branch]) -> None:
    """Drop nodes marked up as boilerplate, unless flagged only by name and wrapping main content."""
    for branch in reversed(branches):
        branch.all_chars = branch.chars + sum(
            child.all_chars for child in branch.children
        )
        branch.landmarks = {branch.role}.union(
            *(child.landmarks for child in branch.children)
        )
    for branch in branches:
        wraps_main = Role.MAIN in branch.landmarks or (
            Role.TITLE in branch.landmarks
            and 2 * branch.all_chars > branches[0].all_chars
        )
        branch.kept = branch.role != Role.FURNITURE and (
            branch.role != Role.SUSPECT or wraps_main
        )


def _score_branch(branch: Branch) -> None:
    """Compute a branch's composite importance and information (amount of varying non-link text)."""
    children = branch.children = [child for child in branch.children if child.kept]
    content_weight = max(branch.content_importance, _MIN_CONTENT_IMPORTANCE)
    own_info = (branch.chars - branch.link_chars) * content_weight
    branch.size = branch.chars + sum(child.size for child in children)
    branch.linked = branch.link_chars + sum(child.linked for child in children)
    branch.information = own_info + sum(child.information for child in children)
    branch.landmarks = {branch.role} & {Role.TITLE, Role.MAIN, Role.ARTICLE}
    branch.landmarks.update(*(child.landmarks for child in children))
    weighted_sum = own_info + sum(child.size * child.importance for child in children)
    branch.importance = weighted_sum / branch.size if branch.size else 0.0
    if children and branch.pages > 1:
        weight = _ATTENUATION**branch.styles
        branch.importance = (
            1 - weight
        ) * branch.style_importance + weight * branch.importance


def _find_dominant_container(region: Branch) -> Branch | None:
    """Return the child holding the main content, or None if `region` is itself its container."""
    containers = [child for child in region.children if child.role >= Role.BOX]
    is_main = region.role == Role.MAIN and Role.ARTICLE not in region.landmarks
    if not containers or is_main or region.role == Role.ARTICLE:
        return None
    best = max(containers, key=Branch.pull)
    if best.pages == 1 and not best.children and not best.landmarks:
        return None
    excluded = (child for child in region.children if child.role >= Role.TITLE)
    text_info = region.information - sum(child.information for child in excluded)
    rest_score = (
        _LANDMARK_WEIGHT * text_info + sum(c.pull() for c in containers) - best.pull()
    )
    return best if best.pull() >= _DOMINANCE_RATIO * rest_score else None


def prune(branches: list[Branch], min_importance: float) -> list[bool]:
    """Return whether each node's own text is main content. Parents must precede their children.

    Descend from the root along the branch with most of the information, dropping sibling containers
    unless they contain the title. Within the resulting region, drop branches whose importance is
    below `min_importance` times the region's. Plain paragraphs and headings there are always kept,
    as is a branch with most of the region's text, however many pages repeat it. Link lists are
    dropped.
    """
    for branch in branches[1:]:
        branches[branch.parent].children.append(branch)
    _drop_boilerplate(branches)
    for branch in reversed(branches):
        _score_branch(branch)

    region, ancestors = branches[0], []
    while best := _find_dominant_container(region):
        for child in region.children:
            is_text = child.role < Role.BOX or Role.TITLE in child.landmarks
            child.kept = child is best or (
                is_text and child.importance >= min_importance
            )
        ancestors.append(region)
        region = best

    threshold = min_importance * region.information / max(region.size, 1)
    stack = [region]
    while stack:
        for child in stack.pop().children:
            has_most_text = 2 * child.size > region.size
            is_important = (
                child.role not in _TEXT_ROLES and child.importance >= threshold
            )
            child.kept = child.is_plain_text() or has_most_text or is_important
            if has_most_text:
                stack.append(child)

    for branch in branches[1:]:
        branch.kept &= branches[branch.parent].kept
    for branch in ancestors:
        own_info = (branch.chars - branch.link_chars) * branch.content_importance
        branch.kept = own_info >= min_importance * branch.chars
    return [branch.kept for branch in branches]
