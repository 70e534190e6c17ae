"""Main text of web pages, judged by a graphical model over the page's tree.

Every element of a page is either content or not. What an element looks like
speaks for one or the other, and an element tends to be like its parent. Messages
passed up and then down the tree (sum-product) give each element's exact
probability under both. Text of elements that are likely content is kept.

The model counts how labelled elements look. Pages that mark their article label
themselves; the model then also reads pages that mark it in other ways.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from math import exp, log

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Pages used for training, about; a hash of their url chooses them.
TRAINING_PAGES = 2_000

TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^'\">]+)*+)>|<[!?][^>]*>", re.S)
# What a tag is once quotes on the page don't match: it ends at the next >, quoted or not.
PLAIN_TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*)([^>]*)>")
NAMES = re.compile(r"""(?:^|\s)(?:class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)

RAW_TEXT = {"script", "style", "textarea", "title"}
# Text inside these is never shown as part of the page's text.
DROPPED = {*RAW_TEXT, "template", "noscript", "iframe", "svg", "select"}
# Nothing but its own closing tag ends an element of this kind; one cut off by the end of the page counts.
RAW_TEXT_END = {tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*(?:>|\Z)", re.I | re.A) for tag in RAW_TEXT}
VOID = set("area base br col embed hr img input link meta source track wbr".split())
# These run on in the text around them; all other elements are blocks.
INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark math q rp rt ruby s "
    "samp small span strike strong sub sup time tt u var wbr".split()
)
# An element of the first kind ends where one of the listed elements starts.
ENDS_AT = {
    "p": set(
        "address article aside blockquote div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr "
        "main nav ol p pre section table ul".split()
    ),
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "tr": {"tr"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "option": {"option"},
    "head": {"body"},
}

# Words in class, id and role names that tell what an element is for.
AROUND = re.compile(
    r"ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|header|login|masthead|menu|modal|"
    r"nav\w*|newsletter|notice|pagination|popup|promo\w*|related|replies|reply|search|share|sharing|sidebar|"
    r"signup|skip|social|sponsor\w*|subscribe|tags?|toolbar|widget"
)
ARTICLE = re.compile(r"article\w*|content|entry|main|post|story|text")
# Words that say where or how something is shown, not what it is.
NEUTRAL = re.compile(
    r"area|bar|block|body|bottom|box|button\w*|col|column|container|form|group|inner|item|items|left|links?|list|"
    r"outer|page|panel|posts|right|row|section|site|slot|small|top|unit|wrap\w*|\w"
)
NEVER = {"nav", "footer", "aside", "form", "button", "menu", "dialog", "head", *DROPPED}


@dataclass
class Element:
    """An element of a page; ``parts`` holds texts and the numbers of child elements."""

    tag: str
    names: str
    parent: int
    parts: list[str | int] = field(default_factory=list)
    letters: int = 0
    linked: int = 0


def parse(page: str) -> list[Element]:
    """The elements of a page, parents before children; unclosed ones end with their parent.

    Dropped elements are listed without what they hold. One that nothing closes further
    down holds nothing. The time grows with the length of the page, however broken.
    """
    elements = [Element("", "", -1)]
    # Open elements: tag, number, and the depth of the block they are in. Those
    # inside a dropped element have its number.
    path, is_open = [("", 0, 0)], Counter()
    lower = page.lower()
    last_closed: dict[str, int] = {}
    quotes_match = True
    at = start = 0

    def end(depth: int) -> None:
        is_open.subtract(tag for tag, _, _ in path[depth:])
        del path[depth:]

    while (found := page.find("<", start)) >= 0:
        token = TOKEN.match(page, found) if quotes_match else PLAIN_TAG.match(page, found)
        if not token and (page[found + 1 : found + 2].isalpha() or page[found + 1 : found + 2] in "/!?"):
            if page.find(">", found) < 0:
                break
            # Looking to the end of the page for a quote again and again takes too long.
            if page[found + 1 : found + 2] in "!?":
                token = TOKEN.match(page, found)
            else:
                quotes_match, token = False, PLAIN_TAG.match(page, found)
        if not token:
            start = found + 1
            continue
        closing, tag = token.group(1), (token.group(2) or "").lower()
        within = path[-1][1]
        if found > at and elements[within].tag not in DROPPED:
            elements[within].parts.append(page[at:found])
        at = start = token.end()
        if not tag:
            continue
        if closing:
            if is_open[tag] > 0:
                end(next(depth for depth in range(len(path) - 1, 0, -1) if path[depth][0] == tag))
            continue
        # Styling left open inside a block ends with the block.
        depth = path[-1][2]
        if tag in ENDS_AT.get(path[depth][0], ()):
            end(depth)
        number = path[-1][1]
        if elements[number].tag not in DROPPED:
            names = " ".join(name.strip("\"'") for name in NAMES.findall(token.group(3))).lower()
            elements[number].parts.append(len(elements))
            elements.append(Element(tag, names, number))
            number = len(elements) - 1
        if tag in VOID or token.group(3).endswith("/"):
            continue
        if tag in RAW_TEXT:
            closed = RAW_TEXT_END[tag].search(page, at)
            at = start = closed.end() if closed else len(page)
            continue
        if tag in DROPPED:
            if tag not in last_closed:
                last_closed[tag] = lower.rfind(f"</{tag}")
            if last_closed[tag] < at:
                continue
        path.append((tag, number, path[-1][2] if tag in INLINE else len(path)))
        is_open[tag] += 1
    if at < len(page) and elements[path[-1][1]].tag not in DROPPED:
        elements[path[-1][1]].parts.append(page[at:])
    for element in reversed(elements):
        element.letters += sum(len(part) for part in element.parts if isinstance(part, str))
        if element.tag == "a":
            element.linked = element.letters
        if element.parent >= 0:
            elements[element.parent].letters += element.letters
            elements[element.parent].linked += element.linked
    return elements


def named(names: str) -> str:
    """What the names of an element make of it: around, article, partly (in doubt) or otherwise.

    A name like ``social-history`` has a word for what stands around articles, but
    also one that tells something else, and an ``article-header`` holds the title.
    """
    kinds = set()
    for name in names.split():
        words = re.findall(r"[a-z]+", name)
        around = [word for word in words if AROUND.fullmatch(word)]
        article = [word for word in words if ARTICLE.fullmatch(word) and word not in around]
        others = [word for word in words if word not in around and word not in article and not NEUTRAL.fullmatch(word)]
        if around:
            kinds.add("partly" if others or (article and set(around) == {"header"}) else "around")
        elif article:
            kinds.add("article")
    return next((kind for kind in ("around", "partly", "article") if kind in kinds), "otherwise")


def owners(elements: list[Element]) -> list[int]:
    """The block each element belongs to: itself, or the nearest one above inline elements."""
    found = [0]
    for number, element in enumerate(elements[1:], start=1):
        found.append(found[element.parent] if element.tag in INLINE else number)
    return found


def _link_share(element: Element) -> float:
    return element.linked / element.letters if element.letters else 0.0


def _looks(element: Element, above: Element | None = None) -> list[str]:
    """What an element looks like below the block ``above``, one value for each aspect."""
    kind = element.tag if element.tag in NEVER or element.tag in ("article", "main", "header") else ""
    if not kind and re.fullmatch(r"h[1-6]", element.tag):
        kind = "heading"
    links = _link_share(element)
    if above is not None and links > 0.5 and _link_share(above) > 0.5:
        # The block above has spoken for these links already.
        links = 0.2
    return [
        f"tag {kind or 'block'}",
        f"named {named(element.names)}",
        f"links {'most' if links > 0.5 else 'some' if links > 0.1 else 'few'}",
        f"letters {min(len(str(element.letters)), 4)}",
    ]


def own_labels(elements: list[Element]) -> list[bool] | None:
    """Which elements a page itself marks as its article, or None when it marks none."""
    labels, marked = [], False
    for element in elements:
        inside = element.parent >= 0 and labels[element.parent]
        if element.tag in ("article", "main"):
            inside = marked = True
        elif element.tag in NEVER or element.tag == "header" or named(element.names) == "around":
            inside = False
        labels.append(inside)
    return labels if marked else None


@dataclass(frozen=True)
class PageModel:
    """Log odds of each look, and how often an element is content given its parent."""

    looks: dict[str, float]
    stays: float
    starts: float

    def content(self, elements: list[Element]) -> list[float]:
        """Probability of being content for every element; inline ones share that of their block."""
        owner = owners(elements)
        blocks = [number for number in range(1, len(elements)) if owner[number] == number]
        above = {number: owner[elements[number].parent] for number in blocks}
        own = [0.0] * len(elements)
        for number in (0, *blocks):
            looks = _looks(elements[number], elements[above[number]] if number else None)
            own[number] = min(30.0, max(-30.0, sum(self.looks.get(look, 0.0) for look in looks)))
        # Up: each block tells the one above how well both states of that one fit it
        # and all below it. ``below`` sums these ratios in logs.
        below, told = list(own), [0.0] * len(elements)
        for number in reversed(blocks):
            odds = exp(min(below[number], 300.0))
            told[number] = log((self.stays * odds + 1 - self.stays) / (self.starts * odds + 1 - self.starts))
            below[above[number]] += told[number]
        # Down: what the rest of the page says about the block above, without the
        # block's own message, and from there about the block.
        total = [0.0] * len(elements)
        total[0] = below[0] + log(self.starts / (1 - self.starts))
        for number in blocks:
            parent = _chance(total[above[number]] - told[number])
            prior = parent * self.stays + (1 - parent) * self.starts
            total[number] = below[number] + log(prior / (1 - prior))
        return [_chance(total[number]) for number in owner]

    def extract(self, page: str | None) -> str:
        """The main text: blocks in page order, joined by one space."""
        if not page:
            return ""
        elements = parse(page)
        kept = [chance > 0.5 for chance in self.content(elements)]
        out: list[str] = []

        stack: list[tuple[int, Iterator]] = [(0, iter(elements[0].parts))]
        while stack:
            number, parts = stack[-1]
            part = next(parts, None)
            if part is None:
                stack.pop()
                if elements[number].tag not in INLINE:
                    out.append(" ")
            elif isinstance(part, str):
                if kept[number]:
                    out.append(html.unescape(part))
            else:
                if elements[part].tag not in INLINE:
                    out.append(" ")
                if elements[part].tag not in DROPPED:
                    stack.append((part, iter(elements[part].parts)))
        return " ".join("".join(out).split())


def _chance(odds: float) -> float:
    return min(1 - 1e-12, max(1e-12, 1 / (1 + exp(-min(300.0, max(-300.0, odds))))))


def fit_pages(pages: DataFrame) -> PageModel:
    """Count looks over about TRAINING_PAGES pages of ``pages`` (``url``, ``html``).

    What is known of the web in general counts like some extra elements, so that a
    look that the sample lacks, or shows on one side only, isn't judged blindly.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter = Counter()
        for batch in batches:
            for page in batch["html"]:
                elements = parse(page)
                labels = own_labels(elements)
                owner = owners(elements)
                for number, label in enumerate(labels or ()):
                    if number and owner[number] == number:
                        above = owner[elements[number].parent]
                        counts.update((look, label) for look in _looks(elements[number], elements[above]))
                        counts[f"parent {labels[above]}", label] += 1
        rows = [(look, label, n) for (look, label), n in counts.items()]
        yield pd.DataFrame(rows, columns=["look", "label", "n"])

    # Chosen by url, so the other pages' html isn't read, and each task counts its own.
    chosen = F.pmod(F.xxhash64("url"), F.lit(max(1, pages.count()))) < TRAINING_PAGES
    sample = pages.where(chosen & F.col("html").isNotNull()).select("html")
    rows = sample.mapInPandas(count, "look string, label boolean, n long").groupBy("look", "label").agg(F.sum("n")).collect()
    counts = {(look, label): n for look, label, n in rows}
    return _model(counts)


# Elements added for each look: (content, not content).
GENERAL = {
    **{f"tag {tag}": (0, 200) for tag in NEVER},
    "tag header": (10, 200),
    "tag article": (500, 10),
    "tag main": (500, 10),
    "tag heading": (500, 200),
    "tag block": (3000, 2000),
    "named around": (0, 2000),
    "named partly": (100, 300),
    "named article": (500, 50),
    "named otherwise": (1500, 1500),
    "links most": (50, 500),
    "links some": (200, 200),
    "links few": (400, 200),
    **{f"letters {size}": (200, 200) for size in range(1, 5)},
    "parent True": (1700, 300),
    "parent False": (10, 2000),
}


def _model(counts: dict[tuple[str, bool], int]) -> PageModel:
    def share(look: str, label: bool) -> float:
        aspect = look.split()[0]
        names = [name for name in GENERAL if name.split()[0] == aspect]
        seen = sum(counts.get((name, label), 0) for name in names)
        # The sample weighs at most ten times what is known in general.
        general = sum(GENERAL[name][not label] for name in names)
        weight = min(1.0, 10 * general / seen) if seen else 0.0
        return (weight * counts.get((look, label), 0) + GENERAL[look][not label] + 0.5) / (
            weight * seen + general + 0.5 * len(names)
        )

    looks = {
        look: log(share(look, True) / share(look, False)) for look in GENERAL if not look.startswith("parent")
    }
    # Articles hold lists of links and very short blocks too: alone, such a look can't
    # overrule the block above.
    looks |= {look: max(-0.5, odds) for look, odds in looks.items() if look.startswith(("links", "letters"))}

    def follows(parent: bool) -> float:
        yes, no = (
            min(counts.get((f"parent {parent}", label), 0), 1000) + GENERAL[f"parent {parent}"][not label]
            for label in (True, False)
        )
        return yes / (yes + no)

    return PageModel(looks, follows(True), follows(False))


def page_text(pages: DataFrame, model: PageModel) -> DataFrame:
    """page_id, url, the main text of ``html`` ("" if none) and its number of characters."""

    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(model.extract, na_action=None)

    text = F.pandas_udf(extract, "string")(F.col("html"))
    return pages.select("page_id", "url", text.alias("text")).withColumn(
        "n_chars", F.char_length("text").cast("long")
    )


def page_text_report(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every row of ``pages``."""
    pages = spark.read.parquet(f"{root}/pages.parquet")
    return page_text(pages, fit_pages(pages))
