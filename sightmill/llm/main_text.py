"""Main text extraction from web pages using tag-path ratios.

Article paragraphs share a tag path and have high text and punctuation density. Each path is
scored on those features, and the scores are smoothed over the tag-path tree. Blocks on paths
that score close to the maximum are extracted as the main text.
"""

import pyarrow as pa
from pyspark.sql import DataFrame

from sightmill.llm.batches import add_arrow_columns
from sightmill.llm.page_paths import REGION_TAGS, TagPath, split_page
from sightmill.llm.words import sanitize_text

DEFAULT_THRESHOLD = 0.5

# Tags and class, id or role keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs byline comment"
    " comments complementary consent contentinfo cookie cookies copyright dialog discussion foot"
    " footer gdpr masthead menu modal nav navbar navigation newsletter notice pagination popup"
    " promo related replies reply respond responses share sharing side sidebar signup social"
    " sponsor sponsored subscribe toolbar topbar widget".split()
)
_ARTICLE_TAGS = frozenset("article main".split())
_ARTICLE_KEYWORDS = frozenset("article entry post story".split())

# Fraction of a score that propagates across a region boundary.
_REGION_DAMPING = 0.35
# Score multipliers for text inside article markup, text that follows the headline, and text in
# repeated containers such as comments and teasers.
_ARTICLE_BONUS = 3.0
_HEADLINE_BONUS = 3.0
_LISTING_PENALTY = 0.5
_MIN_LEAD_CHARS = 80
_MAX_LINK_DENSITY = 0.6


def extract_main_text(
    pages: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Add or replace ``text`` with the main text extracted from the full ``html``.

    Blocks are separated by blank lines. Character references are decoded, and whitespace within
    a block is collapsed to a single space. A path counts as content if its smoothed score is at
    least ``threshold`` times the highest score on the page.

    Null HTML and boilerplate-only pages produce an empty string. Malformed markup is parsed on a
    best-effort basis. Rows are processed independently, so duplicates are preserved and no
    shuffle is needed.
    """

    def extract_batch(batch: pa.RecordBatch) -> dict:
        return {
            "text": [
                extract_page_text(html, threshold) for html in batch["html"].to_pylist()
            ]
        }

    return add_arrow_columns(
        pages, extract_batch, "text string", html=sanitize_text("html")
    )


def extract_page_text(html: str, threshold: float = DEFAULT_THRESHOLD) -> str:
    """Extract the main text from a single HTML page."""
    paths, blocks = split_page(html)
    paths = _remove_boilerplate(paths)
    smoothed = _smooth_scores(
        paths, _score_paths(paths, _find_headline_parents(paths, blocks))
    )
    scores = {path: smoothed[path] for path in paths if _contains_prose(path)}
    cutoff = threshold * max(scores.values(), default=0)
    # Lower the cutoff for headlines, which are often one region above the article body.
    content_paths = {
        path
        for path, score in scores.items()
        if score >= cutoff * (_REGION_DAMPING if path.tag == "h1" else 1)
    }
    return "\n\n".join(text for path, text in blocks if path in content_paths)


def _score_paths(
    paths: list[TagPath], headline_parents: set[TagPath]
) -> dict[TagPath, float]:
    """Score paths by the geometric mean of total and per-block text and punctuation counts."""
    in_article = set()
    near_headline = set()
    in_listing = set()
    scores = {}
    for path in paths:
        if path.parent in in_article or path.tag in _ARTICLE_TAGS:
            in_article.add(path)
        if (
            path in headline_parents
            or path.parent in near_headline
            and not _is_damping_boundary(path)
        ):
            near_headline.add(path)
        if (
            path.parent in in_listing
            or _is_damping_boundary(path)
            and path.n_elements > 1
        ):
            in_listing.add(path)
        scores[path] = 0.0
        if _contains_prose(path):
            text_length = path.n_chars - path.n_link_chars
            n_punctuation = path.n_marks + 1
            text_ratio = text_length / path.n_blocks
            punctuation_ratio = n_punctuation / path.n_blocks
            scores[path] = (
                (text_length * text_ratio * n_punctuation * punctuation_ratio) ** 0.25
                * (_ARTICLE_BONUS if path in in_article else 1)
                * (_HEADLINE_BONUS if path in near_headline else 1)
                * (_LISTING_PENALTY if path in in_listing else 1)
            )
    return scores


def _find_headline_parents(
    paths: list[TagPath], blocks: list[tuple[TagPath, str]]
) -> set[TagPath]:
    """Return the containers of each headline and the first sufficiently long block after it."""
    prose_paths = set(filter(_contains_prose, paths))
    parents = set()
    expecting_lead = False
    for path, text in blocks:
        if path in prose_paths and (
            path.tag == "h1" or expecting_lead and len(text) >= _MIN_LEAD_CHARS
        ):
            parents.add(path if _is_damping_boundary(path) else path.parent)
            expecting_lead = path.tag == "h1"
    return parents


def _smooth_scores(
    paths: list[TagPath], scores: dict[TagPath, float]
) -> dict[TagPath, float]:
    """Propagate each score to all other paths, damping it at every region boundary crossed.

    This lets headings, lists and quotations inherit the score of the surrounding paragraphs.
    """
    subtree_scores = dict(scores)
    for path in reversed(paths[1:]):
        subtree_scores[path.parent] += (
            _parent_propagation_weight(path) * subtree_scores[path]
        )
    smoothed = dict(subtree_scores)
    for path in paths[1:]:
        outside_score = (
            smoothed[path.parent]
            - _parent_propagation_weight(path) * subtree_scores[path]
        )
        smoothed[path] += outside_score * (_REGION_DAMPING if _is_region(path) else 1)
    return smoothed


def _parent_propagation_weight(path: TagPath) -> float:
    return _REGION_DAMPING if _is_damping_boundary(path) else 1


def _is_damping_boundary(path: TagPath) -> bool:
    is_paragraph_like = path.n_elements > 1 and not path.holds_several_blocks
    return (_is_region(path) or path.tag == "td") and not is_paragraph_like


def _is_region(path: TagPath) -> bool:
    is_content_section = path.tag == "section" and (
        path.n_elements > 1 or not path.names
    )
    return path.tag in REGION_TAGS and path.tag != "header" and not is_content_section


def _contains_prose(path: TagPath) -> bool:
    is_link_list = (
        path.n_link_chars > _MAX_LINK_DENSITY * path.n_chars and path.tag != "h1"
    )
    return path.n_blocks > 0 and not is_link_list


def _remove_boilerplate(paths: list[TagPath]) -> list[TagPath]:
    """Remove subtrees marked as boilerplate, such as menus, headers, ads and comments.

    Boilerplate markers are ignored on wrappers containing the headline and most of the page text.
    """
    subtree_chars = {path: path.n_chars for path in paths}
    headline_paths = {path for path in paths if path.tag in ("h1", "main")}
    for path in reversed(paths[1:]):
        subtree_chars[path.parent] += subtree_chars[path]
        if path in headline_paths:
            headline_paths.add(path.parent)
    in_article = {paths[0]: False}
    for path in paths[1:]:
        if path.parent not in in_article:
            continue
        is_article = path.tag in _ARTICLE_TAGS or bool(path.names & _ARTICLE_KEYWORDS)
        is_in_article = is_article or in_article[path.parent]
        is_boilerplate = (
            path.tag in _BOILERPLATE_TAGS or path.names & _BOILERPLATE_KEYWORDS
        )
        is_page_header = "header" in (path.tag, *path.names) and not is_in_article
        is_wrapper = (
            path in headline_paths and 2 * subtree_chars[path] > subtree_chars[paths[0]]
        )
        if not is_page_header and (is_wrapper or not is_boilerplate):
            in_article[path] = is_in_article
    return list(in_article)
