"""HTML tags and attribute keywords that identify page parts. Used as model features, not rules."""

from __future__ import annotations

import re
from functools import lru_cache
from typing import NamedTuple

# Maps each page part to its tags and common keywords in its class, id and role attributes.
PAGE_PARTS = {
    "menu": (
        "nav menu",
        "nav navbar navigation menu menubar breadcrumb breadcrumbs pagination pager toolbar toc",
    ),
    "header": ("header", "header masthead topbar banner logo brand"),
    "footer": ("footer", "footer foot contentinfo colophon copyright legal imprint"),
    "sidebar": ("aside", "sidebar side aside complementary widget widgets rail"),
    "advert": (
        "",
        """ad ads adv advert adverts advertisement advertisements advertising adsbygoogle adsense
        sponsor sponsored promo promoted promotion""",
    ),
    "notice": (
        "dialog",
        """notice notification announcement cookie cookies consent gdpr alert dialog modal popup
        paywall disclaimer""",
    ),
    "form": ("form", "form search login signup subscribe subscription newsletter"),
    "comments": (
        "",
        "comments comment replies reply respond responses discussion thread",
    ),
    "links": (
        "",
        "related share sharing social tags recommended popular trending teaser",
    ),
    "content": (
        "article main",
        "article main content post entry story body text prose",
    ),
}
CUE_BITS = {part: 1 << index for index, part in enumerate(PAGE_PARTS)}
BOILERPLATE_MASK = sum(CUE_BITS.values()) - CUE_BITS["content"]
# Words that only describe position or presentation. A cue next to an unknown word is weak, because
# the name may refer to a topic: "side-panel" is a sidebar, but "side-effects" is not.
LAYOUT_WORDS = (
    """area bar block bottom box btn button buttons container count global inline inner
    item label left link links list outer page panel primary reader right secondary section site
    slot sub top unit user wrap wrapper""".split()
)
# Cues that are also common article section titles. An id equal to one of these is a weak match too.
SECTION_TITLES = (
    """advertising announcement consent cookies discussion legal login navigation
    notification promotion responses search social subscription""".split()
)
LOOSE_ID, LOOSE_CLASS, PLAIN_ID, PLAIN = range(1, 5)

_TAG_CUES = {
    tag: CUE_BITS[part]
    for part, (tags, _) in PAGE_PARTS.items()
    for tag in tags.split()
}
_WORD_CUES = {
    word: CUE_BITS[part]
    for part, (_, words) in PAGE_PARTS.items()
    for word in words.split()
}
_KNOWN_WORDS = {*_WORD_CUES, *LAYOUT_WORDS}
_MAX_WORD_LENGTH = max(map(len, _KNOWN_WORDS))
# Class-like attributes categorize an element; id-like attributes may hold its title instead.
_CLASS_LIKE = ("class", "role", "itemprop", "data-testid")
_ID_LIKE = ("id", "aria-label")
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_WORD_PATTERN = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class ElementCues(NamedTuple):
    """An element's `CUE_BITS` mask, its style (the tag and first class), and whether it is hidden.

    ``naming`` is the boilerplate match strength, from `LOOSE_ID` to `PLAIN`, or 0 for no match.
    """

    cues: int = 0
    naming: int = 0
    style: str = ""
    hidden: bool = False


@lru_cache(maxsize=2048)
def describe(tag: str, attributes: str) -> ElementCues:
    attrs = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    cues = _TAG_CUES.get(tag, 0)
    match_strength = PLAIN if cues & BOILERPLATE_MASK else 0
    classes = [name for key in _CLASS_LIKE for name in attrs.get(key, "").split()]
    classes += ["ad" for key in attrs if f"{key}-".startswith("data-ad-")]
    names = [(name, LOOSE_CLASS, PLAIN) for name in classes]
    for identifier in filter(None, map(attrs.get, _ID_LIKE)):
        names += [
            (
                identifier,
                LOOSE_ID,
                LOOSE_ID if identifier.lower() in SECTION_TITLES else PLAIN_ID,
            )
        ]
    names += [(tag, PLAIN, PLAIN)] * ("-" in tag)
    for name, weak_level, strong_level in names:
        words = {
            part
            for word in _WORD_PATTERN.findall(name)
            for part in _split_compound_word(word.lower())
        }
        name_cues = sum({_WORD_CUES.get(word, 0) for word in words})
        if name_cues & BOILERPLATE_MASK:
            is_strong_match = all(
                word in _KNOWN_WORDS or len(word) < 3 for word in words
            )
            match_strength = max(
                match_strength, strong_level if is_strong_match else weak_level
            )
        cues |= name_cues
    is_hidden = "hidden" in attrs or bool(
        _HIDDEN_STYLE_PATTERN.search(attrs.get("style", ""))
    )
    return ElementCues(cues, match_strength, " ".join([tag, *classes[:1]]), is_hidden)


@lru_cache(maxsize=2048)
def _split_compound_word(word: str) -> tuple[str, ...]:
    """Split a compound of two known words, such as "commentlist". Leave other words unsplit."""
    split_points = (
        range(2, min(len(word) - 1, _MAX_WORD_LENGTH + 1))
        if word not in _KNOWN_WORDS
        else ()
    )
    candidates = ((word[:i], word[i:]) for i in split_points)
    return next(filter(_KNOWN_WORDS.issuperset, candidates), (word,))
