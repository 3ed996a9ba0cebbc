"""Main text of web pages, with each host's template deduced from equivalence classes of page tokens.

A page's tokens are the start and end tags of its containers (known by their path
of tags and classes) and its texts outside ``article`` and ``main``. Tokens that occur
on the same pages of a host form an equivalence class; a class of several tokens
that most pages have belongs to the template. Containers of the template nest by
their paths: the innermost one that still holds most of the text is the slot of
the main text. Texts of the template are dropped as boilerplate.

A page's own ``article`` or ``main`` checks the slot: what the slot holds beside it is
left out, and it stands in where the page has no such slot or its host no template.

What names itself a menu, footer, sidebar, notice, advert, form or comment
section is left out on every page, with or without a template. Text inside
``article`` or ``main`` is never judged by repetition, so copies of one article stay whole.

NULL and empty pages have the text ''. Pages without a host share one template of their own.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagewise.llm.hashing import Rolling, byte_values, joined_bytes
from wagewise.sources.workbooks import ship_code_with_tasks
from wagewise.session import checkpointed

# Elements whose content is never read.
UNREAD = "script style noscript template title textarea select svg iframe object".split()
# Elements that hold something other than the article, and words that say so in a class, id or role.
OTHER_PARTS = set("nav footer aside form menu dialog button head".split())
OTHER_WORDS = set("""ad ads advert adverts advertisement sponsor sponsored promo banner cookie cookies consent notice notices alert
    sidebar menu nav navbar navigation breadcrumb breadcrumbs footer contentinfo complementary comment comments reply replies
    discussion disqus related share sharing social newsletter subscribe subscription signup login search popup modal widget pagination pager""".split())
ARTICLE = {"article", "main"}
BLOCKS = set("""address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6
    head header hr html li main menu nav ol option p pre section summary table tbody td tfoot th thead tr ul""".split())
CONTAINERS = BLOCKS - set("p hr h1 h2 h3 h4 h5 h6 li dt dd tr td th option html body".split())

# A class belongs to the template if it has so many tokens and so many of the host's pages have it.
CLASS_TOKENS, TEMPLATE_PAGES, TEMPLATE_SHARE = 2, 3, 0.5
MAIN_SHARE = 0.7
# Templates are broadcast up to this many tokens in all; beyond it, they are joined by a shuffle.
BROADCAST_TOKENS = 200_000

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*)>""", re.DOTALL)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
_ARTICLE_TAG = re.compile(r"<(?:article|main)\b", re.IGNORECASE)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_TOKENS = "array<struct<token: long, main: boolean, chars: long, depth: int>>"
_TOKENS_TYPE = pa.list_(pa.struct([("token", pa.int64()), ("main", pa.bool_()), ("chars", pa.int64()), ("depth", pa.int32())]))


def blocks_of(page: str) -> list[tuple[str, tuple[str, ...], bool]]:
    """Blocks of readable text in page order: text, path of containers down to the article, and whether it is inside the article.

    A class such as ``has-sidebar`` on a container around the article speaks of
    the page, not of the container. So if no article is left, names outside it are not judged.
    """
    blocks = list(_blocks(page, judge_outside=True))
    if _ARTICLE_TAG.search(page) and not any(inside for _, _, inside in blocks):
        without = list(_blocks(page, judge_outside=False))
        if any(inside for _, _, inside in without):
            return without
    return blocks


def _blocks(page: str, judge_outside: bool) -> Iterator[tuple[str, tuple[str, ...], bool]]:
    stack: list[tuple[str, str, bool, bool]] = []  # tag, label, skipped, inside the article
    pieces: list[str] = []
    at = 0

    def block() -> Iterator[tuple[str, tuple[str, ...], bool]]:
        text = " ".join(html.unescape("".join(pieces)).split())
        pieces.clear()
        if text:
            yield text, tuple(label for _, label, _, _ in stack if label), bool(stack and stack[-1][3])

    while at < len(page):
        found = _TAG.search(page, at)
        if not (stack and stack[-1][2]):
            pieces.append(page[at:found.start() if found else len(page)])
        if not found:
            break
        at, name = found.end(), (found[2] or "").lower()
        if not name:
            continue
        if name in UNREAD and not found[1]:
            close = re.compile(rf"</{name}\b[^>]*>", re.IGNORECASE).search(page, at)
            at = close.end() if close else len(page)
        elif name in BLOCKS:
            yield from block()
            if name in CONTAINERS:
                if found[1]:
                    while any(tag == name for tag, *_ in stack) and stack.pop()[0] != name:
                        pass
                else:
                    names = " ".join("".join(n) for n in _NAMES.findall(found[3]))
                    above = stack[-1] if stack else ("", "", False, False)
                    judged = name not in ARTICLE and (judge_outside or above[3])
                    other = name in OTHER_PARTS or (name == "header" and not above[3]) or judged and not OTHER_WORDS.isdisjoint(
                        w.lower() for w in _WORD.findall(names))
                    stack.append((name, "" if above[3] else f"{name} {names}", above[2] or other, above[3] or name in ARTICLE))
        elif name == "br":
            pieces.append(" ")
    yield from block()


def _hashes(tokens: list[str]) -> list[int]:
    data, bounds = joined_bytes(pa.array(tokens, pa.string()))
    return Rolling(byte_values(data)).of(bounds[:-1], bounds[1:]).view("int64").tolist()


def _path_token(path: tuple[str, ...]) -> str:
    return "\n".join(("path", *path))


def _text_token(path: tuple[str, ...], text: str) -> str:
    return "\n".join(("text", *path, text))


def token_column(page: Column) -> Column:
    """The template candidates of each page: containers with their text length, and texts outside the article."""
    @F.arrow_udf(_TOKENS)
    def tokens(pages: pa.Array) -> pa.Array:
        found: list[dict[str, dict]] = []
        for page in pages.to_pylist():
            found.append(own := {})
            for text, path, inside in blocks_of(page or ""):
                if not inside:
                    own[_text_token(path, text)] = {"main": False, "chars": len(text), "depth": len(path)}
                for depth in range(len(path) + 1):
                    entry = own.setdefault(_path_token(path[:depth]), {"main": True, "chars": 0, "depth": depth})
                    entry["chars"] += len(text)
        hashes = iter(_hashes([token for own in found for token in own]))
        return pa.array([[entry | {"token": next(hashes)} for entry in own.values()] for own in found], _TOKENS_TYPE)
    return tokens(page)


def host_templates(pages: DataFrame) -> DataFrame:
    """Per host: texts (tokens of repeated texts) and slot (the container of the main text), from (page_id, host, html)."""
    tokens = pages.select("host", "page_id", F.explode(token_column(F.col("html"))).alias("t")).select("host", "page_id", "t.*")
    # The sum of one random number for each page with the token stands for its occurrence vector.
    vector = F.sum(F.xxhash64("page_id").cast("decimal(38,0)")).alias("vector")
    known = checkpointed(tokens.groupBy("host", "token", "main", "depth").agg(vector, F.count("*").alias("pages"), F.sum("chars").alias("chars"))
                         .where(F.col("pages") >= TEMPLATE_PAGES))
    classes = known.groupBy("host", "vector", "pages").agg(
        F.collect_list(F.struct("main", "chars", "depth", "token")).alias("members"), F.sum(F.when(F.col("main"), 2).otherwise(1)).alias("tokens"))
    per_host = known.where("main and depth = 0").select(F.col("host").alias("owner"), F.col("pages").alias("all"), F.col("chars").alias("total"))
    valid = classes.where(F.col("tokens") >= CLASS_TOKENS).join(
        per_host, F.col("host").eqNullSafe(F.col("owner"))).where(F.col("pages") >= TEMPLATE_SHARE * F.col("all"))
    member = valid.select("owner", "total", F.explode("members").alias("m")).select("owner", "total", "m.*")
    slot = F.max_by(F.col("token"), F.when(F.col("main") & (F.col("chars") >= MAIN_SHARE * F.col("total")), F.col("depth")))
    return member.groupBy(F.col("owner").alias("host")).agg(slot.alias("slot"), F.collect_list(F.when(~F.col("main"), F.col("token"))).alias("texts"))


def text_column(page: Column, slot: Column, texts: Column) -> Column:
    """The main text of each page, given its host's template (NULL without one)."""
    @F.arrow_udf("string")
    def extract(pages: pa.Array, slots: pa.Array, template_texts: pa.Array) -> pa.Array:
        out, containers = [], {}
        for page, slot_token, repeated in zip(pages.to_pylist(), slots.to_pylist(), template_texts):
            blocks = blocks_of(page or "")
            for path in {path for _, path, _ in blocks} - containers.keys():
                containers[path] = _hashes([_path_token(path[:depth]) for depth in range(len(path) + 1)])
            kept = [block for block in blocks if slot_token in containers[block[1]]]
            marked = [block for block in blocks if block[2]]
            if marked:
                kept = [block for block in kept if block[2]] or marked
            elif repeated.is_valid:
                known, kept = set(repeated.as_py()), kept or blocks
                kept = [block for block, token in zip(kept, _hashes([_text_token(path, text) for text, path, _ in kept])) if token not in known]
            else:
                kept = blocks
            out.append("\n".join(text for text, _, _ in kept))
        return pa.array(out, pa.string())
    return extract(page, slot, texts)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) for every row of ``pages`` (page_id, url, html)."""
    ship_code_with_tasks()
    hosted = pages.select("page_id", "url", "html", F.lower(F.regexp_extract("url", r"^\w+://(?:[^/?#@]*@)?([^/?#:]+)", 1)).alias("host"))
    templates = checkpointed(host_templates(hosted).select(F.col("host").alias("owner"), "slot", "texts"))
    held = templates.agg(F.sum(F.size("texts") + 1)).first()[0] or 0
    joined = hosted.join(F.broadcast(templates) if held <= BROADCAST_TOKENS else templates, F.col("host").eqNullSafe(F.col("owner")), "left")
    return joined.select("page_id", "url", text_column(F.col("html"), F.col("slot"), F.col("texts")).alias("text"))
