"""Linear-time tokenizer that splits HTML, including malformed markup, into tags, word runs and text blocks."""

import html
import re
from collections import Counter
from dataclasses import dataclass, field
from typing import NamedTuple

WORD, LINKED_WORD = "word", "linked word"

# HTML elements by category: layout containers, text blocks, and elements without an end tag.
LAYOUT_TAGS = frozenset("article body center div header html main section".split())
_TEXT_TAGS = frozenset(
    "address blockquote br caption dd details dl dt figcaption figure h1 h2 h3 h4 h5 h6 hr li ol p pre summary "
    "table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IMPLICITLY_CLOSED_TAGS = frozenset("a dd dt li option p td th tr".split())

# Tags, and keywords in a class, id or role attribute, that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form menu nav select svg".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies footer masthead menu modal nav navbar navigation newsletter notice pagination popup "
    "promo related replies share sidebar social sponsor sponsored subscribe".split()
)

# Prefixes of modifier classes to ignore (`has-sidebar` is not a sidebar), and keywords that indicate an article.
_MODIFIER_WORDS = frozenset("category has no tag with without".split())
_ARTICLE_WORDS = frozenset("article entry post story".split())

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(?P<raw>iframe|noscript|script|style|template|textarea|title)(?=[\s>])(?![^>]*/>).*?(?:</(?P=raw)\s*>|\Z)
      | <(?P<end>/)?(?P<name>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)(?:>|\Z)
      | <[!?/][^>]*+(?:>|\Z)""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")
_FORM_OR_CONTENT = re.compile(
    r"<(?:(?P<form>form)|/form|(?P<content>article|h1))[\s>]", re.ASCII | re.IGNORECASE
)


class Token(NamedTuple):
    """A tag, or a run of `count` words in the text block at index `block`."""

    kind: str
    count: int = 1
    block: int | None = None


@dataclass
class _Element:
    name: str
    is_hidden: bool
    first: int
    end: int | None = None


@dataclass
class Page:
    """A tokenized page. Scripts, styles, comments and boilerplate such as menus and ads produce no tokens."""

    tokens: list[Token] = field(default_factory=list)
    _blocks: list[list[str]] = field(default_factory=lambda: [[]])
    _open: list[_Element] = field(default_factory=lambda: [_Element("", False, 0)])
    _depths: Counter = field(default_factory=Counter)
    _landmarks: list[_Element] = field(default_factory=list)

    @classmethod
    def parse(cls, source: str) -> "Page":
        """Parse a complete HTML document."""
        page = cls()
        position = 0
        wrapper_offset = _find_wrapping_form(source)
        for match in _MARKUP.finditer(source):
            page._add_text(source[position : match.start()])
            position = match.end()
            if match["end"]:
                page._end_element(match["name"].lower())
            elif match["name"]:
                page._start_element(
                    match["name"].lower(),
                    match["attributes"],
                    match.start() == wrapper_offset,
                )
        page._add_text(source[position:])
        return page

    def block_text(self, block_id: int) -> str:
        """Return a block's text with whitespace trimmed and collapsed."""
        return " ".join("".join(self._blocks[block_id]).split())

    def landmark(self) -> range | None:
        """Return the token range of the only `article`, else the only one with an `h1`, else the only `main`."""
        spans = [
            (element.name, range(element.first, element.end or len(self.tokens)))
            for element in self._landmarks
        ]
        articles, mains = (
            [span for name, span in spans if name == tag and span]
            for tag in ("article", "main")
        )
        articles_with_h1 = [
            span for span in articles if any(self.tokens[i].kind == "h1" for i in span)
        ]
        return next(
            (
                candidates[0]
                for candidates in (articles, articles_with_h1, mains)
                if len(candidates) == 1
            ),
            None,
        )

    def _add_text(self, raw_text: str) -> None:
        if not raw_text or self._open[-1].is_hidden:
            return
        text = (
            html.unescape(_OVERLONG_REFERENCE.sub("�", raw_text))
            if "&" in raw_text
            else raw_text
        )
        self._blocks[-1].append(text)
        if word_count := len(text.split()):
            self.tokens.append(
                Token(
                    LINKED_WORD if self._depths["a"] else WORD,
                    word_count,
                    len(self._blocks) - 1,
                )
            )

    def _add_tag(self, name: str, is_hidden: bool) -> None:
        is_block = name in LAYOUT_TAGS or name in _TEXT_TAGS
        if self._blocks[-1] and (
            is_block or name in ("aside", "footer", "form", "nav")
        ):
            self._blocks.append([])
        if not is_hidden:
            self.tokens.append(Token(name if is_block or name == "a" else "inline"))

    def _start_element(self, name: str, attributes: str, wraps_page: bool) -> None:
        current_tag = self._open[-1].name
        ends_paragraph = (
            current_tag == "p"
            and name != "br"
            and (name in LAYOUT_TAGS or name in _TEXT_TAGS)
        )
        if ends_paragraph or (current_tag == name and name in _IMPLICITLY_CLOSED_TAGS):
            self._end_element(current_tag)
        # A form or an unclosed menu may wrap the whole page, so `main` is never hidden.
        is_hidden = name not in ("html", "body", "main") and (
            self._open[-1].is_hidden
            or self._is_furniture("div" if wraps_page else name, attributes)
        )
        self._add_tag(name, is_hidden)
        if name in _VOID_TAGS or (is_hidden and attributes.endswith("/")):
            return
        self._open.append(_Element(name, is_hidden, len(self.tokens)))
        if name in ("article", "main") and not is_hidden and not self._depths[name]:
            self._landmarks.append(self._open[-1])
        self._depths[name] += 1

    def _end_element(self, name: str) -> None:
        element = self._open[-1]
        depth = self._depths[name]
        while depth and self._depths[name] == depth:
            element = self._open.pop()
            element.end = len(self.tokens)
            self._depths[element.name] -= 1
        self._add_tag(name, element.is_hidden)

    def _is_furniture(self, name: str, attributes: str) -> bool:
        attrs = {
            key: value.strip("\"'")
            for key, value in _ATTRIBUTE.findall(attributes.lower())
        }
        if (
            name in _BOILERPLATE_TAGS
            or "hidden" in attrs
            or "display:none" in attrs.get("style", "").replace(" ", "")
        ):
            return True
        labels = [
            label
            for key in ("class", "id", "role")
            if key in attrs
            for label in attrs[key].split()
        ]
        label_parts = (re.split(r"[-_\d]+", label) for label in labels)
        keywords = {
            word
            for parts in label_parts
            if parts[0] not in _MODIFIER_WORDS
            for word in parts
        }
        if keywords & _BOILERPLATE_WORDS:
            return True
        # Keep an article's own header, since it contains the headline.
        is_in_article = (
            self._depths["article"] or self._depths["main"] or keywords & _ARTICLE_WORDS
        )
        return "header" in {name, *keywords} and not is_in_article


def _find_wrapping_form(source: str) -> int | None:
    """Return the offset of a form enclosing all `article` and `h1` tags. Some site builders wrap every page in one."""
    tags = list(_FORM_OR_CONTENT.finditer(source))
    content_idx = [i for i, tag in enumerate(tags) if tag["content"]]
    if (
        not content_idx
        or content_idx[0] == 0
        or content_idx[-1] - content_idx[0] >= len(content_idx)
    ):
        return None
    preceding_tag = tags[content_idx[0] - 1]
    return preceding_tag.start() if preceding_tag["form"] else None
