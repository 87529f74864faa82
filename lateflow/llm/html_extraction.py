"""Extract the main text of web pages using tag-path ratios (Wu et al., "Web News Extraction via Path Ratios", 2013).

An article's blocks share a few tag paths that contain long, punctuated text. Text length and punctuation
counts are aggregated per path, smoothed over neighbouring paths, combined into one score and compared with
a threshold. Scoring paths rather than blocks keeps a one-word paragraph along with its longer siblings.
Pages are processed independently, so no shuffle is needed.
"""

import math
from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from lateflow.llm.html_blocks import HEADINGS, PROSE_TAGS, Block, TagPath, parse_blocks

_PUNCTUATION = ".,;:!?。，、！？"

# Class, id and role keywords that identify articles, page headers and other boilerplate.
_ARTICLE_NAMES = frozenset("article entry post story".split())
_PAGE_HEADER_NAMES = frozenset("banner header logo masthead topbar".split())
_BOILERPLATE_NAMES = frozenset(
    """ad ads advert advertisement advertising aside breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies copyright dialog foot footer gdpr hidden login menu modal nav navbar navigation
    newsletter notice pagination popup promo recommended related replies reply responses share sidebar signup social
    sponsor sponsored subscribe toolbar trending widget""".split()
)

# Decay factors for propagating a ratio to the parent path, to each further ancestor, and down to a child path.
_TO_PARENT, _TO_ANCESTOR = 0.95, 0.65
_TO_PROSE, _TO_WRAPPER = 0.97, 0.4
# Score weights for paths outside the article or main element or, failing that, outside the headline's container.
_OUTSIDE_ARTICLE, _AWAY_FROM_HEADLINE = 0.03, 0.2


def extract_main_text(html_col: Column | str, threshold: float = 0.5) -> Column:
    """Apply :func:`extract_article` to an HTML column. Null pages produce an empty string.

    Every row is processed, including duplicates, and no other column is read.
    """

    @F.arrow_udf("string")
    def extract_article_udf(pages: pa.Array) -> pa.Array:
        return pa.array(
            (extract_article(page.as_py() or "", threshold) for page in pages),
            pa.string(),
        )

    return extract_article_udf(html_col)


def extract_article(page: str, threshold: float = 0.5) -> str:
    """Return the text of the blocks whose path scores at least ``threshold`` times the best score.

    Blocks stay in document order, separated by blank lines. Character references are decoded and whitespace
    within a block is collapsed. Link text does not count towards text length, and text marked up as navigation,
    adverts, comments or similar is excluded. Text outside the headline's container is down-weighted, and the
    headline is kept with its article. Returns an empty string if no text remains.
    """
    paths, blocks = parse_blocks(page)
    boilerplate_paths = _find_boilerplate_paths(paths)
    blocks = [block for block in blocks if block.path not in boilerplate_paths]
    article_paths, outside_weight = _find_article_paths(paths, blocks)
    length, punctuation = (
        _smooth_ratios(paths, ratios, article_paths)
        for ratios in compute_path_ratios(blocks)
    )
    scores = {
        path: math.sqrt(length[path] * punctuation[path])
        * (1 if path in article_paths else outside_weight)
        for path in length
    }
    min_score = threshold * max(scores.values(), default=0)
    selected_paths = {path for path, score in scores.items() if score >= min_score}
    if not selected_paths.isdisjoint(article_paths):
        selected_paths.update(path for path in article_paths if path.tag == "h1")
    return "\n\n".join(block.text for block in blocks if block.path in selected_paths)


def compute_path_ratios(
    blocks: list[Block],
) -> tuple[dict[TagPath, float], dict[TagPath, float]]:
    """Compute the text length and punctuation ratios per path, skipping paths that are almost entirely links.

    Sums are divided by the square root of the block count. A plain mean would favour one long notice over
    many paragraphs, and a plain sum would favour a long list of labels.
    """
    block_counts = Counter()
    text_lengths = Counter()
    link_lengths = Counter()
    punctuation_counts = Counter()
    for block in blocks:
        block_counts[block.path] += 1
        text_lengths[block.path] += len(block.text) - block.link_length
        link_lengths[block.path] += block.link_length
        punctuation_counts[block.path] += sum(map(block.text.count, _PUNCTUATION))
    norms = {
        path: math.sqrt(block_counts[path])
        for path in block_counts
        if 4 * text_lengths[path] > link_lengths[path]
    }
    return (
        {path: text_lengths[path] / norms[path] for path in norms},
        {path: (1 + punctuation_counts[path]) / norms[path] for path in norms},
    )


def _smooth_ratios(
    paths: list[TagPath], ratios: dict[TagPath, float], article_paths: set[TagPath]
) -> dict[TagPath, float]:
    """Propagate high ratios to nearby paths, so headings and lists score like the paragraphs around them.

    The root is close to every path, so only text directly inside it contributes to its ratio.
    """
    smoothed = Counter(ratios)
    for path in reversed(paths[1:]):
        ancestor_decay = (
            0 if path.parent is paths[0] or path.tag == "article" else _TO_ANCESTOR
        )
        contribution = ratios.get(path, 0) * (
            _TO_PARENT if path.tag in PROSE_TAGS else ancestor_decay
        )
        smoothed[path.parent] = max(
            smoothed[path.parent], contribution, ancestor_decay * smoothed[path]
        )
    for path in paths[1:]:
        is_prose = (
            path.tag in PROSE_TAGS
            or _is_header(path)
            or (path.parent in article_paths and not path.names)
        )
        child_decay = _TO_PROSE if is_prose else _TO_WRAPPER
        smoothed[path] = max(smoothed[path], child_decay * smoothed[path.parent])
    return {path: smoothed[path] for path in ratios}


def _find_article_paths(
    paths: list[TagPath], blocks: list[Block]
) -> tuple[set[TagPath], float]:
    """Return the paths likely to contain the article (empty if unknown) and the weight for all other paths."""
    non_link_blocks = [block for block in blocks if block.link_length < len(block.text)]
    text_paths = {
        block.path for block in non_link_blocks if block.path.tag not in HEADINGS
    }
    prose_containers = {
        path.parent if path.tag in PROSE_TAGS else path for path in text_paths
    }
    headlines = {block.path for block in blocks if block.path.tag == "h1"}
    container = _find_headline_container(
        paths, headlines, _with_ancestors(paths, text_paths), prose_containers
    )

    enclosing_paths = _with_ancestors(paths, [container])
    if articles := [
        path for path in paths if path in enclosing_paths and path.tag == "article"
    ]:
        return _below(paths, articles[-1]), _OUTSIDE_ARTICLE
    if container not in prose_containers or not headlines:
        # The apparent headline may be the site name, placed above a landmark that has its own heading.
        candidates = _below(paths, container) & _with_ancestors(paths, text_paths)
        for role in ("article", "main"):
            if (
                len(landmarks := [path for path in candidates if path.role == role])
                == 1
            ):
                article_paths = _below(paths, landmarks[0])
                if (
                    next(
                        block
                        for block in non_link_blocks
                        if block.path in article_paths
                    ).path.tag
                    in HEADINGS
                ):
                    return article_paths, _OUTSIDE_ARTICLE
                if not headlines:
                    return article_paths, _AWAY_FROM_HEADLINE
    if container is paths[0]:
        return set(), _AWAY_FROM_HEADLINE
    return _below(paths, container), (
        _OUTSIDE_ARTICLE if container.is_landmark else _AWAY_FROM_HEADLINE
    )


def _find_headline_container(
    paths: list[TagPath],
    headlines: set[TagPath],
    paths_with_text: set[TagPath],
    prose_containers: set[TagPath],
) -> TagPath:
    """Return the innermost element containing both the headline and body text, or the root if there is none.

    If there are several headlines, only those closest to body text are considered.
    """
    containers = {paths[0]: paths[0]}
    for path in paths[1:]:
        is_container = path.is_landmark or (
            path in paths_with_text and not _is_header(path)
        )
        containers[path] = path if is_container else containers[path.parent]

    def distance_to_prose(headline: TagPath) -> tuple[bool, bool]:
        return (
            containers[headline] not in prose_containers,
            containers[headline] is not headline.parent,
        )

    min_distance = min(map(distance_to_prose, headlines), default=None)
    headline_counts = Counter(
        containers[headline]
        for headline in headlines
        if distance_to_prose(headline) == min_distance
    )
    total = headline_counts.total()
    for path in reversed(paths[1:]):
        if headline_counts[path] == total > 0:
            return path
        headline_counts[path.parent] += headline_counts[path]
    return paths[0]


def _find_boilerplate_paths(paths: list[TagPath]) -> set[TagPath]:
    """Return boilerplate paths and their descendants. A path containing the headline is not excluded by name alone.

    Following the HTML standard, an article nested in one that has its own paragraphs is treated as a comment.
    """
    protected_paths = _with_ancestors(
        paths, (path for path in paths if path.tag == "h1" or path.role == "main")
    )
    nearest_article = {paths[0]: None}
    article_paths = set()
    boilerplate_paths = set()
    for path in paths[1:]:
        nearest_article[path] = (
            path if path.tag == "article" else nearest_article[path.parent]
        )
    main_articles = {
        nearest_article[path]
        for path in paths
        if path.tag == "p" and not _is_header(path.parent)
    } & protected_paths
    for path in paths[1:]:
        if (
            path.is_landmark
            or path.parent in article_paths
            or not _ARTICLE_NAMES.isdisjoint(path.names)
        ):
            article_paths.add(path)
        is_comment = (
            path.tag == "article" and nearest_article[path.parent] in main_articles
        )
        has_boilerplate_hint = (
            is_comment
            or path.tag == "form"
            or not _BOILERPLATE_NAMES.isdisjoint(path.names)
        )
        if (
            path.parent in boilerplate_paths
            or path.is_surrounding
            or (has_boilerplate_hint and path not in protected_paths)
            or (_is_header(path) and path.tag != "hgroup" and path not in article_paths)
        ):
            boilerplate_paths.add(path)
    return boilerplate_paths


def _is_header(path: TagPath) -> bool:
    return path.tag in ("header", "hgroup") or not _PAGE_HEADER_NAMES.isdisjoint(
        path.names
    )


def _with_ancestors(
    paths: list[TagPath], start_paths: Iterable[TagPath]
) -> set[TagPath]:
    """Return ``start_paths`` and all their ancestors."""
    result = set(start_paths)
    for path in reversed(paths[1:]):
        if path in result:
            result.add(path.parent)
    return result


def _below(paths: list[TagPath], root: TagPath) -> set[TagPath]:
    """Return ``root`` and all its descendants."""
    subtree = {root}
    for path in paths:
        if path.parent in subtree:
            subtree.add(path)
    return subtree
