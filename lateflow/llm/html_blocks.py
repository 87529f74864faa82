"""Parse possibly malformed HTML into blocks of visible text, each with its tag path."""

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field, replace

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Block-level tags fall into three groups: prose, wrappers around prose, and boilerplate around an article.
PROSE_TAGS = HEADINGS | frozenset(
    "blockquote caption dd details dl dt figcaption figure hgroup li ol p pre section summary".split()
    + "table tbody td tfoot th thead tr ul".split()
)
_SUBHEADINGS = HEADINGS - {"h1"}
_NESTED_PROSE_TAGS = PROSE_TAGS - {"section"}
_WRAPPER_TAGS = frozenset(
    "address article center div fieldset form header main".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
_BLOCK_TAGS = PROSE_TAGS | _WRAPPER_TAGS | _BOILERPLATE_TAGS
# Elements whose content is not rendered as page text.
_SKIPPED_TAGS = "audio button canvas iframe noscript object script select style svg template textarea title video".split()
# The open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    **dict.fromkeys(HEADINGS | {"p"}, HEADINGS),
    **dict.fromkeys(("dd", "dt"), {"dd", "dt"}),
    **dict.fromkeys(("td", "th"), {"td", "th"}),
    "li": {"li"},
    "tr": {"td", "th", "tr"},
}

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?""",
    re.DOTALL,
)
_SKIPPED_TAG_END_PATTERNS = {
    tag: re.compile(rf"</{tag}\b[^>]*>?|\Z", re.IGNORECASE) for tag in _SKIPPED_TAGS
}
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_STATE_NAME = re.compile(r"\b(?:has|with|without|no)[-_]\w+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Inline tags, the names that cause them to be skipped, and a cheap attribute prefilter for those names.
_INLINE_TAGS = frozenset("a b em font i ins label small span strong sub sup u".split())
_HIDDEN_INLINE_NAMES = frozenset("ad ads advert advertisement hidden".split())
_HIDDEN_HINT = re.compile(r"ad|hidden|none", re.IGNORECASE)
_COMMENTS_HEADING = re.compile(
    r"(?:\d+ |readers?'? |user )?comments(?: \(\d+\))?:?|\d+ (?:comment|replies|responses)|leave a (?:comment|reply)",
    re.IGNORECASE,
)
_OVERSIZED_CHAR_REF = re.compile(r"&#[0-9]{100,};?")


@dataclass(eq=False, slots=True)
class TagPath:
    """The path from the root to an element, defined by the tags, classes and names of its block-level ancestors.

    ``names`` holds the words in the element's class, id and role, plus ``hidden`` if it is not displayed.
    ``role`` is the declared role, defaulting to the tag. A headline's parent gets a unique path so that it
    is not merged with similar elements. An element that starts with a heading such as "3 comments" also
    gets a unique path, with the name ``comments``.
    """

    parent: "TagPath | None" = field(default=None, repr=False)
    tag: str = "body"
    classes: str = ""
    names: frozenset[str] = frozenset()
    role: str = "body"

    @property
    def is_landmark(self) -> bool:
        return self.role in ("article", "main")

    @property
    def is_surrounding(self) -> bool:
        return self.tag in _BOILERPLATE_TAGS


@dataclass(slots=True)
class Block:
    """The text between two block boundaries, with the number of characters inside links."""

    path: TagPath
    text: str
    link_length: int


def parse_blocks(page: str) -> tuple[list[TagPath], list[Block]]:
    """Return the page's distinct tag paths (parents first) and its non-empty blocks in document order."""
    stack, open_tags, paths, blocks = [TagPath()], Counter(), {}, []
    text_parts, link_length, in_link, after_break = [], 0, False, False
    block_offsets = [0]

    def fork_path(depth: int, **changes) -> None:
        paths[len(paths)] = stack[depth] = replace(stack[depth], **changes)

    def flush_block() -> None:
        nonlocal link_length
        if text := " ".join("".join(text_parts).split()):
            is_leading_heading = (
                stack[-1].tag in _SUBHEADINGS
                and len(stack) > 2
                and block_offsets[-2] == len(blocks)
            )
            if is_leading_heading and _COMMENTS_HEADING.fullmatch(text):
                fork_path(-2, names=frozenset(["comments"]))
                fork_path(-1, parent=stack[-2])
            blocks.append(Block(stack[-1], text, min(link_length, len(text))))
        text_parts.clear()
        link_length = 0

    def close_element() -> str:
        tag = stack.pop().tag
        block_offsets.pop()
        open_tags[tag] -= 1
        return tag

    for text, tag, is_end, attributes in _tokenize(page):
        if text:
            text_parts.append(text)
            link_length += len(text) * in_link
            after_break = after_break and text.isspace()
        if tag == "a":
            in_link = not is_end and "href" in attributes.lower()
        elif tag == "br" and not after_break:
            text_parts.append(" ")
            after_break = True
        elif tag in ("br", "hr"):
            flush_block()
        elif is_end and (tag in _BLOCK_TAGS or open_tags[tag]):
            flush_block()
            in_link = False
            while open_tags[tag] and close_element() != tag:
                continue
        elif tag in _BLOCK_TAGS or (
            _is_custom_element(tag)
            and not is_end
            and stack[-1].tag not in _NESTED_PROSE_TAGS
        ):
            flush_block()
            while stack[-1].tag == "p" or stack[-1].tag in _IMPLIED_END_TAGS.get(
                tag, ()
            ):
                close_element()
            if tag == "h1" and len(stack) > 1:
                fork_path(-1)
            if (
                path_key := (
                    stack[-1],
                    tag,
                    *_parse_element_attributes(tag, attributes),
                )
            ) not in paths:
                paths[path_key] = TagPath(*path_key)
            stack.append(paths[path_key])
            block_offsets.append(len(blocks))
            open_tags[tag] += 1
    flush_block()
    return [stack[0], *paths.values()], blocks


def _tokenize(page: str) -> Iterator[tuple[str, str, bool, str]]:
    """Yield ``(text, tag, is_end, attributes)`` for each span of decoded text and the tag that follows it."""
    pos, unclosed_tags = 0, set()
    while match := _MARKUP.search(page, pos):
        is_end, tag, attributes = match.groups("")
        text = page[pos : match.start()]
        tag = tag.lower()
        pos = match.end()
        yield _decode_entities(text), tag, bool(is_end), attributes
        if (
            tag in _SKIPPED_TAG_END_PATTERNS
            and not is_end
            and not attributes.endswith("/")
        ):
            pos = _SKIPPED_TAG_END_PATTERNS[tag].search(page, pos).end()
        elif (
            attributes
            and tag not in unclosed_tags
            and not is_end
            and _is_hidden_inline(tag, attributes)
        ):
            if (end := _find_end_tag(page, tag, pos)) is None:
                unclosed_tags.add(tag)
            else:
                pos = end
    yield _decode_entities(page[pos:]), "", False, ""


def _is_hidden_inline(tag: str, attributes: str) -> bool:
    if tag not in _INLINE_TAGS or not _HIDDEN_HINT.search(attributes):
        return False
    _, names, _ = _parse_element_attributes(tag, attributes)
    return not _HIDDEN_INLINE_NAMES.isdisjoint(names)


def _find_end_tag(page: str, tag: str, pos: int) -> int | None:
    """Return the offset of the end tag matching the start tag that ends at ``pos``, or None if it is unclosed."""
    depth = 1
    for match in _MARKUP.finditer(page, pos):
        if (match[2] or "").lower() == tag:
            depth += -1 if match[1] else 1
            if not depth:
                return match.start()
    return None


def _is_custom_element(tag: str) -> bool:
    return "-" in tag


def _decode_entities(text: str) -> str:
    return html.unescape(_OVERSIZED_CHAR_REF.sub("�", text)) if "&" in text else text


def _parse_element_attributes(
    tag: str, attributes: str
) -> tuple[str, frozenset[str], str]:
    """Return an element's classes, names and role. Names omit digits, so elements with numbered ids share a path."""
    values = {name.lower(): value for name, value in _ATTRIBUTE.findall(attributes)}
    name_text = _STATE_NAME.sub(
        "", " ".join(values.get(name, "") for name in ("class", "id", "role"))
    )
    names = {
        part.lower()
        for part in _NAME_PART.findall(
            f"{name_text} {tag}" if _is_custom_element(tag) else name_text
        )
    }
    if "hidden" in values or _HIDDEN_STYLE.search(values.get("style", "")):
        names.add("hidden")
    return (
        values.get("class", ""),
        frozenset(names),
        values.get("role", "").strip("\"'").lower() or tag,
    )
