"""Split HTML pages into text blocks with their tag paths, and make labelled practice pages."""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass
from functools import reduce
from zlib import crc32

import numpy as np

#: A tag begins here; any other "<" is text.
MARKUP = re.compile(r"<(?=/?[a-zA-Z]|[!?])")
_OTHER = r"<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)|"
TAG = re.compile(_OTHER + r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>""", re.DOTALL)
#: For tags whose quotes don't close: they end at the next ">", or with the page.
TORN_TAG = re.compile(_OTHER + r"<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)(?:>|\Z)", re.DOTALL)
#: After so many torn tags in a page, quotes are no longer looked at, so that reading time stays in line with its size.
MOST_TORN = 20
ATTRIBUTE = re.compile(r"""\b(?:class|id|role|itemprop|aria-label)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
NAME = re.compile(r"[a-z]+")
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Their content is never page text. Without an end tag, code runs to the end of the page; of the
#: others only the tag itself is left out.
SILENT = frozenset("script style template title noscript iframe object svg math canvas audio video select textarea".split())
CODE = frozenset({"script", "style"})
#: May be closed by a slash in their own tag.
SELF_CLOSING = frozenset({"svg", "math"})
INLINE = frozenset(
    "a abbr b bdi bdo cite code data del dfn em font i img ins kbd label mark q s samp small span strong sub sup time tt u var wbr".split()
)
#: An opening tag on the left ends open elements on the right.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}


#: Names on a tag path are hashed into so many bits.
PATH_SIZE = 512


@dataclass
class Block:
    """Text without markup, the hashed names on its tag path, its innermost tag, and how many of its characters are links."""

    text: str
    path: int
    tag: str
    linked: int


def names_of(tag: str, attributes: str) -> int:
    """Bits of a tag and of the words of its class, id, role, property and label."""
    found = [tag]
    for groups in ATTRIBUTE.findall(attributes):
        found += [f".{w}" for w in NAME.findall("".join(groups).lower())]
    return reduce(lambda bits, name: bits | 1 << crc32(name.encode()) % PATH_SIZE, found, 0)


def element_ends(page: str, tag: str) -> dict[int, int]:
    """Where every element called ``tag`` ends, by its start; elements without an end tag of their own are left out."""
    found: dict[int, int] = {}
    opened: list[int] = []
    for m in re.finditer(rf"<(/?){re.escape(tag)}(?![^\s/>])[^>]*>?", page, re.IGNORECASE):
        if not m[1]:
            if tag not in SELF_CLOSING or not m[0].endswith("/>"):
                opened.append(m.start())
        elif opened:
            found[opened.pop()] = m.end()
    return found


def blocks(page: str) -> list[Block]:
    """Blocks of text between block-level tags, in page order.

    Inline tags don't interrupt a block. Character references are decoded and white space becomes
    one space. Unclosed, misnested and cut-off markup is read as far as it goes.
    """
    out: list[Block] = []
    # Open elements with the bits of their whole path, and how many of each tag there are.
    elements: list[tuple[str, int]] = []
    opened: Counter[str] = Counter()
    pieces: list[str] = []
    place = ("", 0)
    at = linked = torn = 0
    ends: dict[str, dict[int, int]] = {}
    names: dict[tuple[str, str], int] = {}

    def close_block() -> None:
        nonlocal linked
        if pieces:
            text = " ".join(html.unescape("".join(pieces)).split())
            if text:
                out.append(Block(text, place[1], place[0], linked))
            pieces.clear()
        linked = 0

    def take(piece: str) -> None:
        nonlocal place, linked
        if piece:
            if not pieces or not place[1]:
                place = elements[-1] if elements else ("", 0)
            pieces.append(piece)
            linked += len(piece) if opened["a"] else 0

    def close_elements(depth: int) -> None:
        opened.subtract(tag for tag, _ in elements[depth:])
        del elements[depth:]

    start = 0
    while (found := MARKUP.search(page, start)) is not None:
        start = found.start()
        m = TAG.match(page, start) if torn < MOST_TORN else None
        if m is None:
            torn += 1
            m = TORN_TAG.match(page, start)
        take(page[at:start])
        at = m.end()
        tag = (m[2] or "").lower()
        if tag == "br":
            pieces.append(" ")
        elif tag and tag not in INLINE and tag not in SILENT:
            close_block()
        if m[1]:
            if opened[tag]:
                close_elements(next(i for i in range(len(elements) - 1, -1, -1) if elements[i][0] == tag))
        elif tag in SILENT:
            if tag in CODE:
                end = re.compile(rf"</{re.escape(tag)}\b[^>]*>?", re.IGNORECASE).search(page, at)
                at = end.end() if end else len(page)
            else:
                if tag not in ends:
                    ends[tag] = element_ends(page, tag)
                at = max(at, ends[tag].get(start, at))
        elif tag and tag not in VOID:
            ended = ENDS.get(tag, {"p"} if tag not in INLINE else ())
            for i in range(len(elements) - 1, max(-1, len(elements) - 8), -1):
                if elements[i][0] in ended:
                    close_elements(i)
                    break
                if elements[i][0] not in INLINE and elements[i][0] != "p":
                    break
            if (tag, m[3]) not in names:
                names[tag, m[3]] = names_of(tag, m[3])
            elements.append((tag, names[tag, m[3]] | (elements[-1][1] if elements else 0)))
            opened[tag] += 1
        start = at
    take(page[at:])
    close_block()
    return out


#: Names that sites commonly give to the parts of a page.
PARTS = {
    "menu": "nav menu navbar navigation breadcrumb tabs pagination topnav hauptmenue navigationsleiste menu-principal navegacion fil-ariane",
    "header": "header masthead banner branding topbar logo site-header kopfzeile kopfbereich entete en-tete cabecera encabezado",
    "footer": "footer site-footer copyright colophon legal imprint fusszeile fussbereich impressum pied-de-page mentions-legales pie-de-pagina",
    "sidebar": "sidebar aside widget related recommended popular secondary rail seitenleiste randspalte barre-laterale barra-lateral relacionados",
    "notice": "cookie consent notice alert popup modal gdpr newsletter subscribe paywall hinweis meldung avertissement avis aviso",
    "advert": "ad ads advert advertisement sponsored promo sponsor adsbox werbung anzeige publicite annonce publicidad anuncio",
    "form": "form search login signup contact-form subscribe-form formular suche anmeldung formulaire recherche connexion formulario buscar",
    "comments": "comments comment comment-list replies discussion respond responses kommentare kommentar leserbriefe commentaires commentaire comentarios comentario",
    "share": "share social sharing follow tags toolbar teilen partager compartir",
}
PART_TAGS = {"menu": "nav", "header": "header", "footer": "footer", "sidebar": "aside", "form": "form", "notice": "section", "comments": "section"}
PHRASES = {
    "menu": "Home|About us|Contact|News|Products|Archive|Next page|Blog",
    "header": "Welcome|Daily News|Log in|Your account|Menu",
    "footer": "All rights reserved|Privacy policy|Terms of use|Copyright 2020|Imprint",
    "sidebar": "Related articles|Most read|You may also like|Popular posts|Recent posts",
    "notice": "We use cookies to improve this site|Accept all cookies|Subscribe to our newsletter|Sign up for updates",
    "advert": "Advertisement|Buy now and save|Sponsored content|Limited offer|Click here",
    "form": "Your name|Email address|Send|Search|Password",
    "comments": "Great post, thanks for sharing|Reply|Leave a comment|I don't agree with this|3 comments",
    "share": "Share|Tweet|Follow us|Print this page",
}
ARTICLES = (
    "article post entry content main story article-body entry-content post-body text page-content body-text "
    "artikel beitrag inhalt haupttext contenu texte corps articulo contenido noticia"
).split()
#: Private-use character that marks article blocks of practice pages.
CONTENT = "\ue000"


def practice_page(rng: np.random.Generator) -> str:
    """A random page whose article blocks begin with the character ``CONTENT``.

    Layout, nesting, tag and class names, order and text lengths vary; menus, adverts, notices and
    comments also appear inside the article.
    """
    pick = lambda options: options[int(rng.integers(len(options)))]
    word = lambda: "".join(pick("aeiou") + pick("bcdfglmnprstv") for _ in range(rng.integers(1, 5)))
    words = lambda a, b: " ".join(word() for _ in range(rng.integers(a, b))).capitalize() + pick([".", ".", "", "!"])

    def part(kind: str) -> str:
        name = pick(PARTS[kind].split())
        tag = PART_TAGS.get(kind, "div") if rng.random() < 0.5 else pick(["div", "div", "section", "ul"])
        attribute = pick([f' class="{name}"', f' id="{name}"', f' class="{word()} {name}"']) if tag in ("div", "section", "ul") or rng.random() < 0.5 else ""
        text = lambda: pick(PHRASES[kind].split("|")) if rng.random() < 0.4 else words(1, 5 if kind in ("menu", "share", "form") else 40)
        n = int(rng.integers(1, 9 if kind in ("menu", "comments", "sidebar") else 4))
        if kind in ("menu", "share") or kind in ("sidebar", "footer") and rng.random() < 0.5:
            inner = "".join(pick(["<li><a href='/x'>{}</a></li>", "<a href='/x'>{}</a><br>", "<div><a href='#'>{}</a></div>"]).format(text()) for _ in range(n))
        else:
            inner = "".join(pick(["<p>{}</p>", "{}", "<div>{}</div>", "<h3>{}</h3>", "<div class='{w}'><p>{}</p></div>"]).format(text(), w=word()) for _ in range(n))
        return f"<{tag}{attribute}>{inner}</{tag}>"

    def table() -> str:
        cell = lambda tag: f"<{tag}>{CONTENT}{words(1, pick([3, 5, 20]))}</{tag}>"
        columns = int(rng.integers(1, 5))
        rows = ["".join(cell(pick(["td", "td", "th"]) if k == 0 else "td") for k in range(columns)) for _ in range(rng.integers(1, 7))]
        head = f"<thead><tr>{''.join(cell('th') for _ in range(columns))}</tr></thead>" if rng.random() < 0.4 else ""
        caption = f"<caption>{CONTENT}{words(1, 8)}</caption>" if rng.random() < 0.3 else ""
        return f"<table{pick(['', ' class=data', f' class={word()}'])}>{caption}{head}<tbody>{''.join(f'<tr>{r}</tr>' for r in rows)}</tbody></table>"

    def listing() -> str:
        entries = "".join(f"<dt>{CONTENT}{words(1, 4)}</dt><dd>{CONTENT}{words(1, 25)}</dd>" for _ in range(rng.integers(1, 6)))
        return f"<dl>{entries}</dl>"

    kinds = list(PARTS)
    inside = []
    if rng.random() < 0.85:
        inside.append(pick(["<h1>{}</h1>", "<h1>{}</h1>", "<h2>{}</h2>", "<header><h1>{}</h1></header>"]).format(CONTENT + words(2, 12)))
    for _ in range(int(rng.integers(1, 14))):
        if rng.random() < 0.12:
            inside.append(table() if rng.random() < 0.6 else listing())
            continue
        shape = pick(["<p>{}</p>"] * 8 + ["<figure><img src='x.png'><figcaption>{}</figcaption></figure>", "<p>{}", "<p><b>{}<br>", "<h2>{}</h2>", "<ul><li>{}</li></ul>", "<blockquote><p>{}</p></blockquote>", "<div>{}</div>", "<pre>{}</pre>", "<p>{} <a href='/y'>link</a></p>"])
        inside.append(shape.format(CONTENT + words(1, pick([6, 30, 120]))))
        if rng.random() < 0.08:
            inside.append(part(pick(["advert", "notice", "sidebar", "share", "comments"])))
    if rng.random() < 0.3:
        inside.append(part("comments"))
    body = "".join(inside)
    style = rng.random()
    if style < 0.55:
        body = f"<article>{body}</article>"
    elif style < 0.9:
        body = f'<{(t := pick(["div", "section", "main"]))} {pick(["class", "id"])}="{pick(ARTICLES)}">{body}</{t}>'
    else:
        body = f"<div>{body}</div>"
    before = [part(pick(["menu", "header", "notice", "advert", "form", "share", "sidebar"])) for _ in range(rng.integers(0, 5))]
    after = [part(pick(kinds)) for _ in range(rng.integers(0, 5))]
    if rng.random() < 0.12:
        # The page as a whole is laid out as a table.
        cells = [*before, body, *after]
        gap = pick(["</td><td>", "</td></tr><tr><td>", "</td><td valign='top'>"])
        whole = f"<table width='100%'><tr><td>{gap.join(cells)}</td></tr></table>"
    else:
        whole = "".join(before) + body + "".join(after)
    wrap = pick(["{}", "{}", '<div id="page">{}</div>', '<div class="wrapper"><div class="container">{}</div></div>'])
    return f"<html><head><title>{words(2, 8)}</title></head><body>{wrap.format(whole)}</body></html>"
