"""Main text of web pages: site templates and page furniture are removed.

Elements that a site repeats on many of its pages are found by hashing element
subtrees and counting the hashes per host in Spark. Menus, adverts and the like
that vary from page to page are recognised by their tags and names.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.columns import free_name
from starloom.session import materialize

# Elements that never hold the article's own text.
FURNITURE = frozenset(
    "head script style noscript template nav aside footer button select textarea iframe object svg canvas dialog menu".split()
)
ROLES = frozenset("navigation banner contentinfo complementary search dialog alert alertdialog menu menubar toolbar".split())
# Words in class or id names of furniture.
NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disclaimer"
    " disqus gdpr menu modal nav navbar navigation newsletter notice notices paywall popup promo promoted promotion related"
    " reply replies share sharing sidebar signup social sponsor sponsored subscribe subscription toolbar widget".split()
)
# Those of them that also name content (related-work, share-price) unless only words for page layout stand beside them.
AMBIGUOUS = frozenset("banner disclaimer menu modal notice notices promotion related share sharing social subscription".split())
LAYOUT = frozenset(
    "area article articles bar block bottom box button buttons card cards container content footer group header icon icons inner"
    " item items left link links list media module more outer page panel post posts right row section site slot stories story text"
    " tools top wrap wrapper".split()
)
CONTENT = frozenset(("article", "main"))
_CONTAINERS = frozenset("div section ul ol dl table nav header footer aside form figure".split())
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q ruby s samp small span strike strong"
    " sub sup time tt u var wbr".split()
)
# Elements whose end tag may be missing: a start tag of the second group closes them, unless one of the third lies between.
_ENDED_BY = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dt": (("dt", "dd"), ("dl",)),
    "dd": (("dt", "dd"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr", "td", "th"), ("table",)),
}
_LABELS = frozenset(("label", "legend"))
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_NAME = re.compile(r"[a-z]+")
# Names such as no-sidebar tell what a part has or lacks, not what it is.
_STATE = re.compile(r"(?<!\S)(?:no|non|has|have|with|without)[-_]\S+")


class _Element:
    """An open element: ``part`` is the innermost container around its text, itself included, and ``outer`` the one around it.

    ``doubtful`` holds those around it, or itself, that are furniture unless they frame the content.
    """

    __slots__ = ("tag", "kept", "within", "digest", "part", "outer", "doubtful", "titled", "names")

    def __init__(self, tag: str, kept: bool, within: bool, outer: _Element | None, doubtful: tuple) -> None:
        self.tag, self.kept, self.within, self.doubtful = tag, kept, within, doubtful
        self.titled, self.names = False, ""
        self.digest = xxhash.xxh64(tag) if tag in _CONTAINERS else None
        self.part, self.outer = (self if self.digest else outer), outer


class PageReader(HTMLParser):
    """Collects the text runs of a page that are not furniture, each with the containers around it.

    Only elements that decide something are tracked. An end tag closes the
    nearest open element of its name and whatever was left open inside; one
    without a start is ignored, and a page that breaks off closes everything.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open = [_Element("", True, False, None, ())]
        self.tags: Counter[str] = Counter()
        self.runs: list[tuple[str, _Element]] = []
        self.digests: list[_Element] = []
        self.contents: list[_Element] = []

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag not in _INLINE:
            self._add(" ")
            self._end(("p",), ())
        if tag in _ENDED_BY:
            self._end(*_ENDED_BY[tag])
        if tag in _VOID or tag == "html":
            return
        above = self.open[-1]
        found = {k: (v or "").lower() for k, v in attrs if k in ("class", "id", "role")}
        names = f"{found.get('class', '')} {found.get('id', '')}" if found else ""
        if tag == "p" and found.get("role") not in ROLES and not _is_furniture(names):
            return
        within = above.within or tag in CONTENT
        kept = above.kept and tag not in FURNITURE and found.get("role") not in ROLES
        if tag == "header" and not within or tag in _LABELS and above.doubtful:
            kept = False
        element = _Element(tag, kept, within, above.part, above.doubtful)
        if tag == "form" or found.get("role") == "form" or tag not in CONTENT and tag != "body" and _is_furniture(names):
            element.doubtful, element.names = (*above.doubtful, element), names
        if kept and tag in CONTENT:
            self.contents.append(element)
        if tag == "h1":
            for outer in above.doubtful:
                outer.titled = True
        if element.digest:
            self.digests.append(element)
        elif element.part:
            element.part.digest.update(f"<{tag}>")
        self.open.append(element)
        self.tags[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)
        if tag == "svg":
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag not in _INLINE:
            self._add(" ")
        self._end((tag,), ())

    def _end(self, tags: tuple, limits: tuple) -> None:
        """Close the nearest open element among ``tags``, if there is one inside the nearest of ``limits``."""
        if any(self.tags[t] for t in tags):
            for k in range(len(self.open) - 1, 0, -1):
                if self.open[k].tag in limits:
                    break
                if self.open[k].tag in tags:
                    self._leave(k)
                    break

    def handle_data(self, data: str) -> None:
        if part := self.open[-1].part:
            part.digest.update(data)
        self._add(data)

    def close(self) -> None:
        super().close()
        self._leave(1)

    def _leave(self, k: int) -> None:
        """Close the open elements from the ``k``-th on; a container's hash goes into that of the one around it."""
        while len(self.open) > k:
            element = self.open.pop()
            self.tags[element.tag] -= 1
            if element.digest and element.outer:
                element.outer.digest.update(element.digest.digest())

    def _add(self, text: str) -> None:
        top = self.open[-1]
        if top.kept:
            self.runs.append((text, top))

    def frames(self) -> set[_Element]:
        """Doubtful elements that are no furniture, as the page's content lies in them.

        These are the ones around ``main`` and around the longest marked content, and
        those of the same names around other content. Teasers and comments marked as
        articles are shorter than the content and lie in parts of other names. If
        no text is left outside doubtful elements, forms and titled elements hold the page.
        """
        found: set[_Element] = set()
        if any(c.doubtful for c in self.contents):
            sizes = dict.fromkeys(self.contents, 0)
            inner = {c.doubtful: c for c in reversed(self.contents)}
            for text, element in self.runs:
                if element.within and element.doubtful in inner:
                    sizes[inner[element.doubtful]] += len(text.strip())
            found.update(max(self.contents, key=sizes.__getitem__).doubtful)
            found.update(e for c in self.contents if c.tag == "main" for e in c.doubtful)
            alike = {(e.tag, e.names) for e in found}
            found.update(e for c in self.contents for e in c.doubtful if (e.tag, e.names) in alike)
        if not any(found.issuperset(e.doubtful) and not text.isspace() and text for text, e in self.runs):
            found.update(d for _, e in self.runs for d in e.doubtful if d.titled or d.tag == "form")
        return found


def _is_furniture(names: str) -> bool:
    if NAMES.isdisjoint(_NAME.findall(names)):
        return False
    for name in _STATE.sub(" ", names).split():
        words = set(_NAME.findall(name))
        found = words & NAMES
        if found - AMBIGUOUS or found and words <= NAMES | LAYOUT:
            return True
    return False


def _signed(digest: int) -> int:
    return digest - 2**64 if digest >= 2**63 else digest


def _hashes_around(part: _Element | None, hashes: dict[int, int]) -> list[int]:
    found = []
    while part:
        found.append(hashes[id(part)])
        part = part.outer
    return found


def read_page(html: str) -> tuple[list[str], list[list[int]], list[int]]:
    """Text runs that are not furniture, the hashes of the containers around each, and all container hashes.

    If the page marks its content (``article`` or ``main``), runs outside it are left out.
    """
    reader = PageReader()
    reader.feed(html)
    reader.close()
    hashes = {id(e): _signed(e.digest.intdigest()) for e in reader.digests}
    frames = reader.frames()
    has_content = any(frames.issuperset(c.doubtful) for c in reader.contents)
    texts, around, last, space = [], [], None, False
    for text, element in reader.runs:
        # White space between texts needs no list of its containers.
        if not text or text.isspace():
            space = True
            continue
        if has_content and not element.within or not frames.issuperset(element.doubtful):
            continue
        if last is element.part and texts:
            texts[-1] += [" ", text] if space else [text]
        else:
            texts.append([" ", text] if space else [text])
            around.append(_hashes_around(element.part, hashes))
            last = element.part
        space = False
    return ["".join(t) for t in texts], around, sorted(set(hashes.values()))


def _recurring(pages: DataFrame, least_pages: int, least_share: float, into: str) -> DataFrame:
    """Per host, the containers found on ``least_pages`` pages and on ``least_share`` of its pages, equal pages counting once.

    The share bounds their number per host.
    """
    totals = materialize(pages.groupBy("host").agg(F.countDistinct("page").alias("total")), "page-counts")
    around = F.flatten("pieces.around").alias("around")
    part = pages.select("host", "page", around, F.explode("parts").alias("part"))
    # Only containers around remaining text (``used``) can still change the result.
    part = part.select("host", "page", "part", F.array_contains("around", F.col("part")).alias("used")).distinct()
    counts = part.groupBy("host", "part").agg(F.countDistinct("page").alias("n"), F.max("used").alias("used"))
    often = counts.where((F.col("n") >= least_pages) & F.col("used")).join(totals, "host")
    often = often.where(F.col("n") >= least_share * F.col("total"))
    return materialize(often.groupBy("host").agg(F.collect_set("part").alias(into)), "recurring")


def _outside(pieces: Column, containers: Column) -> Column:
    return F.filter(pieces, lambda p: ~F.coalesce(F.arrays_overlap(p["around"], containers), F.lit(False)))


def _letters(pieces: Column) -> Column:
    return F.aggregate(pieces, F.lit(0), lambda n, p: n + p["letters"])


def extract_text(
    pages: DataFrame,
    url: str = "url",
    html: str = "html",
    into: str = "text",
    least_pages: int = 2,
    least_share: float = 0.25,
    own_letters: int = 100,
) -> DataFrame:
    """Add the main text of every page as the column ``into`` (empty if there is none).

    A container, inside the marked content or not, is part of the site's template
    if the same subtree recurs on ``least_pages`` pages and ``least_share`` of the
    pages of the host; its text is removed. Only pages with text of their own
    beside all that recurs bear witness: ``own_letters`` letters, or a tenth of a
    short page. Copies of a story that differ in a date or a counter have none, so
    a much-copied story is not taken for a template. NULL pages are empty.
    White space becomes one space, and character references are decoded.
    """
    parsed_name, host_name, removed_name = (free_name(pages, n) for n in ("parsed", "host", "removed"))
    kind = "struct<texts:array<string>,around:array<array<bigint>>,parts:array<bigint>>"

    @F.pandas_udf(kind)
    def parse(documents: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([read_page(d or "") for d in documents], columns=["texts", "around", "parts"])

    host = F.coalesce(F.lower(F.regexp_extract(F.col(f"`{url}`"), "^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))
    # Pages are parsed once to count subtrees and again to extract text, which costs less than storing parsed pages.
    parsed = pages.withColumns({parsed_name: parse(F.col(f"`{html}`")), host_name: host})
    pieces = F.arrays_zip(F.col(f"{parsed_name}.texts").alias("text"), F.col(f"{parsed_name}.around").alias("around"))
    digests = F.transform(
        pieces,
        lambda p: F.struct(
            F.xxhash64(p["text"]).alias("digest"),
            F.length(F.translate(p["text"], " \t\r\n0123456789.,:;/-", "")).alias("letters"),
            p["around"].alias("around"),
        ),
    )
    seen = parsed.select(
        F.col(host_name).alias("host"),
        F.xxhash64(F.array_join(f"{parsed_name}.texts", "")).alias("page"),
        digests.alias("pieces"),
        F.col(f"{parsed_name}.parts").alias("parts"),
    )
    seen = materialize(seen, "page-parts")
    told = seen.join(_recurring(seen, least_pages, least_share, "recurring"), "host")
    told = told.withColumn("own", _outside(F.col("pieces"), F.col("recurring")))
    told = told.where(_letters(F.col("own")) >= F.least(F.lit(own_letters), F.greatest(F.lit(1), _letters(F.col("pieces")) / 10)))
    told = told.select(
        "host", F.xxhash64("own.digest").alias("page"), "pieces", F.array_intersect("parts", "recurring").alias("parts")
    )
    removed = _recurring(told, least_pages, least_share, removed_name)
    rows = parsed.join(removed.withColumnRenamed("host", host_name), host_name, "left")
    joined = F.array_join(F.transform(_outside(pieces, F.col(removed_name)), lambda r: r["text"]), " ")
    spaces = "[\\s\\u0085\\p{Z}]+"
    text = F.trim(F.regexp_replace(joined, spaces, " "))
    return rows.withColumn(into, text).select(*(f"`{c}`" for c in dict.fromkeys([*pages.columns, into])))
