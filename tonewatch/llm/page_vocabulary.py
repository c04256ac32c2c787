"""Tags, keywords and text patterns for distinguishing web page boilerplate from content."""

import re

CONTAINER_TAGS = frozenset(
    {"", "article", "body", "center", "div", "form", "main", "section", "td"}
)
BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())

# Keywords matched against classes, ids, ARIA roles and custom element names.
COMMENT_WORDS = frozenset(
    "comment commentlist comments disqus feedback replies reply respond responses".split()
)
_UNAMBIGUOUS_BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle adsense adslot advert advertisement adverts breadcrumb breadcrumbs comment commentlist
    comments contentinfo crumbs disqus footer masthead menubar nav navbar newsletter pager pagination popup promo
    sidebar signup sponsored subscribe toolbar topbar widget widgets""".split()
)
# These keywords can also be the topic of an article.
_AMBIGUOUS_BOILERPLATE_WORDS = frozenset(
    """advertising alert banner complementary consent cookie cookies copyright dialog disclaimer discussion feedback
    foot gdpr legal login menu modal navigation notice overlay rail recommended related replies reply respond responses
    search share sharing side social sponsor tags trending""".split()
)
# These keywords name page components, so they disambiguate an ambiguous keyword in the same name.
_LAYOUT_WORDS = frozenset(
    """area articles bar block bottom box button buttons container form icons item left links list main page panel post
    posts right section site stories top wrap wrapper""".split()
)
BOILERPLATE_WORDS = _UNAMBIGUOUS_BOILERPLATE_WORDS | _AMBIGUOUS_BOILERPLATE_WORDS
HEADER_WORDS = frozenset({"head", "header"})
CONTENT_WORDS = frozenset("article content entry main post story".split())

# Text patterns for boilerplate that markup does not identify: complete labels and phrases from legal notices.
_COMMENTS_PATTERN = r"(?:reader |user )?comments?|replies|responses|leave a (?:comment|reply)|commentaires|comentarios|kommentare"
_PROMOTIONS_PATTERN = r"advertisement|anzeige|publicidad|publicité|sponsored|related (?:articles|posts|stories)|share this"
COMMENT_LABEL = re.compile(rf"[\d\s]*(?:{_COMMENTS_PATTERN})[\W\d]*", re.IGNORECASE)
BOILERPLATE_LABEL = re.compile(
    rf"[\d\s]*(?:{_COMMENTS_PATTERN}|{_PROMOTIONS_PATTERN})[\W\d]*", re.IGNORECASE
)
LEGAL_NOTICE = re.compile(
    r"we use cookies|site uses cookies|all rights reserved", re.IGNORECASE
)

# Modifier classes such as "has-sidebar" or "tag-cookies" describe an element's state or topic, not its role.
_MODIFIER = re.compile(r"(?<!\S)(?:category|has|is|no|tag|with)[-_]\S*")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


def tokenize_names(names: str) -> set[str]:
    """Split names such as ``site-footer cookieNotice`` into a set of lowercase words, ignoring modifier classes."""
    return (
        {word.lower() for word in _NAME_WORD.findall(_MODIFIER.sub("", names))}
        if names
        else set()
    )


def score_boilerplate_name(name: str) -> float:
    """Score how strongly a class or id indicates boilerplate, from 0 to 1.

    For example, ``share-buttons`` scores 1, ``share`` 0.5 and ``share-price`` 0.25.
    """
    words = tokenize_names(name)
    if words & _UNAMBIGUOUS_BOILERPLATE_WORDS:
        return 1.0
    if not words & _AMBIGUOUS_BOILERPLATE_WORDS:
        return 0.0
    n_matches = len(words & _AMBIGUOUS_BOILERPLATE_WORDS) + len(words & _LAYOUT_WORDS)
    return min(n_matches / 2, 1) * n_matches / len(words)
