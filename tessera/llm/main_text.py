"""Main text of web pages, by a linear-chain conditional random field over their text blocks."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Container, Iterator
from functools import lru_cache
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.example_pages import example_page
from tessera.sources.tables import read_table

EXAMPLES = 3000  # labelled pages that the model is trained on
PASSES = 250

_EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
_HIDDEN = frozenset("script style template noscript head title textarea select option iframe object svg".split())
#: Formulas stand inside sentences: tags of presentation, then of content.
_FORMULA = frozenset("""
    math maction maligngroup malignmark menclose merror mfenced mfrac mglyph mi mlabeledtr mlongdiv mmultiscripts mn mo mover
    mpadded mphantom mprescripts mroot mrow ms mscarries mscarry msgroup msline mspace msqrt msrow mstack mstyle msub msubsup
    msup mtable mtd mtext mtr munder munderover none semantics annotation annotation-xml
    abs and apply approx arccos arccosh arccot arccoth arccsc arccsch arcsec arcsech arcsin arcsinh arctan arctanh arg bind bvar
    card cartesianproduct cbytes ceiling cerror ci cn codomain complexes compose condition conjugate cos cosh cot coth cs csc
    csch csymbol curl declare degree determinant diff divergence divide domain domainofapplication emptyset eq equivalent
    eulergamma exists exp exponentiale factorial factorof false floor fn forall gcd geq grad gt ident image imaginary imaginaryi
    implies in infinity int integers intersect interval inverse lambda laplacian lcm leq limit list ln log logbase lowlimit lt
    matrix matrixrow max mean median min minus mode moment momentabout naturalnumbers neq not notanumber notin notprsubset
    notsubset or otherwise outerproduct partialdiff pi piece piecewise plus power primes product prsubset quotient rationals
    real reals reln rem root scalarproduct sdev sec sech selector sep set setdiff share sin sinh subset sum tan tanh tendsto
    times transpose true union uplimit variance vector vectorproduct xor""".split())
_INLINE = _FORMULA | frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
                    "strike strong sub sup time tt u var wbr".split())
#: Tags that can stand in a head; any other one, or text, ends a head that is still open.
_IN_HEAD = frozenset("base basefont bgsound head html link meta noframes noscript script style template title".split())
#: Tags whose opening ends an open element of the same group.
_ENDS = {"p": ("p",), "li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr",), "td": ("td", "th"), "th": ("td", "th")}
_SCOPES = frozenset("ul ol dl table article section div main aside nav header footer form body".split())


class Block(NamedTuple):
    """A leaf of the page: its text, what is known of the tags around it, and linked characters."""

    text: str
    around: Element
    linked: int


class Element(NamedTuple):
    """An open tag with the features of all tags around it, and the nearest tag that is not inline."""

    tag: str
    features: frozenset[str]
    outer: str


_PAGE = Element("", frozenset(), "")


@lru_cache(10_000)
def _name_features(names: str) -> frozenset[str]:
    return frozenset(f"name {n}" for n in re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", names).lower()))


class _Blocks(HTMLParser):
    """Splits a page into blocks at every tag that is not inline.

    An element takes over the features of its parent, and the places of open tags are kept by name,
    so that the time does not depend on how deep a page nests.
    """

    def __init__(self, known: Container[str] | None):
        super().__init__(convert_charrefs=True)
        self.known = known
        self.open: list[Element] = []
        self.places: defaultdict[str, list[int]] = defaultdict(list)
        self.found: list[Block] = []
        self.texts: list[str] = []
        self.around = _PAGE
        self.linked = 0
        self.hidden = 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Sections like <![if ...]> end at the next > and say nothing; the text after them stays."""
        return self.parse_bogus_comment(i)

    def end_block(self) -> None:
        text = " ".join("".join(self.texts).split())
        if text:
            self.found.append(Block(text, self.around, self.linked))
        self.texts, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "body" or (tag not in _IN_HEAD and self._directly_in_head()):
            self._close(("head",), frozenset(["template"]))
        if tag not in _INLINE:
            self.end_block()
        elif tag == "br":
            self.texts.append(" ")
        if tag in _ENDS or (tag not in _INLINE and tag not in _EMPTY):
            self._close(_ENDS.get(tag, ("p",)), _SCOPES)
        if tag not in _EMPTY:
            self._open(tag, " ".join(v for k, v in attrs if v and k in ("class", "id", "role")))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in _EMPTY:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag not in _INLINE:
            self.end_block()
        self._close((tag,), frozenset())

    def _directly_in_head(self) -> bool:
        return bool(self.open) and self.open[-1].tag == "head"

    def _open(self, tag: str, names: str) -> None:
        parent = self.open[-1] if self.open else _PAGE
        new, outer = _name_features(names), parent.outer
        if tag not in _INLINE and tag not in ("html", "body"):
            new, outer = new | {f"tag {tag}"} | ({f"in {outer} {tag}"} if outer else set()), tag
        if self.known is not None:
            new = frozenset(f for f in new if f in self.known)
        self.places[tag].append(len(self.open))
        self.open.append(Element(tag, parent.features if new <= parent.features else parent.features | new, outer))
        self.hidden += tag in _HIDDEN

    def _close(self, tags: tuple[str, ...], until: frozenset[str]) -> None:
        """Close the innermost of ``tags`` and all in it, unless one of ``until`` is open inside it."""
        at = max((self.places[tag][-1] for tag in tags if self.places.get(tag)), default=-1)
        if at > max((self.places[tag][-1] for tag in until if self.places.get(tag)), default=-1):
            while len(self.open) > at:
                tag = self.open.pop().tag
                self.places[tag].pop()
                self.hidden -= tag in _HIDDEN

    def handle_data(self, data: str) -> None:
        if self._directly_in_head() and not data.isspace():
            self._close(("head",), frozenset())
        if self.hidden or not data:
            return
        if not self.texts or not data.isspace():
            self.around = self.open[-1] if self.open else _PAGE
        self.texts.append(data)
        if self.places.get("a"):
            self.linked += len(data)


def page_blocks(html: str, known: Container[str] | None = None) -> list[Block]:
    """The text blocks of a page in order, with character references decoded.

    Blocks remember the features of the tags around them, or only those in ``known``.
    """
    parser = _Blocks(known)
    parser.feed(html)
    parser.close()
    parser.end_block()
    return parser.found


def _features(blocks: list[Block]) -> Iterator[list[str]]:
    """What the model sees of each block: the tags and names around it, and its text's shape."""
    for at, block in enumerate(blocks):
        found = set(block.around.features)
        words = block.text.split(" ", 5)
        if len(words) < 6:
            found.update(f"word {w.strip('.,:;!?').lower()}" for w in words)
        found.update((f"leaf {block.around.outer}", f"length {min(len(block.text), 4000).bit_length()}",
                      f"links {4 * block.linked // len(block.text)}", f"end {block.text[-1] in '.!?:'}", "any",
                      f"first {at == 0}", f"last {at == len(blocks) - 1}"))
        yield sorted(found)


class ChainModel(NamedTuple):
    """Weight of each feature for main text, and of each pair of neighbouring labels."""

    weights: dict[str, float]
    moves: np.ndarray

    def main_blocks(self, blocks: list[Block]) -> list[Block]:
        """The blocks that the most likely labelling (Viterbi) calls main text."""
        best, back = np.zeros(2), []
        for found in _features(blocks):
            paths = best[:, None] + self.moves
            back.append(paths.argmax(axis=0))
            best = paths.max(axis=0) + (0.0, sum(self.weights.get(f, 0.0) for f in found))
        label, kept = int(best.argmax()), []
        for block, origin in zip(reversed(blocks), reversed(back)):
            if label:
                kept.append(block)
            label = int(origin[label])
        return kept[::-1]


def train_extractor(pages: list[tuple[str, list[str]]], at_least: int = 15, decay: float = 0.02) -> ChainModel:
    """Fit the field to labelled pages (html, texts of the main blocks) by maximum likelihood.

    All pages advance together, one block per step of the forward and backward sums.
    Features of fewer than ``at_least`` blocks are left out.
    """
    parsed = [(page_blocks(html), set(main)) for html, main in pages]
    counts = Counter(f for blocks, _ in parsed for found in _features(blocks) for f in found)
    ids = {f: k for k, f in enumerate(f for f, n in counts.items() if n >= at_least)}
    columns, cells, labels, lengths = [], [], [], []
    for blocks, wanted in parsed:
        for at, found in enumerate(_features(blocks)):
            found = [f for f in found if f in ids]
            columns += [ids[f] for f in found]
            cells += [(len(lengths), at)] * len(found)
        labels.append([b.text in wanted for b in blocks])
        lengths.append(len(blocks))
    longest, n = max(lengths), len(lengths)
    columns, cells = np.array(columns), np.array(cells) @ (longest, 1)
    real = np.arange(longest) < np.array(lengths)[:, None]
    truth = np.zeros((n, longest), int)
    truth[real] = np.concatenate(labels)
    both = real[:, 1:]
    pairs = np.bincount((2 * truth[:, :-1] + truth[:, 1:])[both], minlength=4).reshape(2, 2)
    weights, moves = np.zeros(len(ids)), np.zeros((2, 2))
    seen, moves_seen = np.full(len(ids), 1e-6), np.full((2, 2), 1e-6)
    for _ in range(PASSES):
        score = np.zeros((n, longest, 2))
        score[:, :, 1] = np.bincount(cells, weights[columns], n * longest).reshape(n, longest)
        ahead, behind = score.copy(), np.zeros_like(score)
        for t in range(1, longest):
            ahead[:, t] += np.logaddexp(*(ahead[:, t - 1, k, None] + moves[k] for k in (0, 1))) * real[:, t, None]
        for t in range(longest - 2, -1, -1):
            after = score[:, t + 1] + behind[:, t + 1]
            behind[:, t] = np.logaddexp(*(moves[:, k] + after[:, k, None] for k in (0, 1))) * real[:, t + 1, None]
        total = ahead + behind
        main = np.exp(total[:, :, 1] - np.logaddexp(total[:, :, 0], total[:, :, 1]))
        slope = np.bincount(columns, (main - truth).ravel()[cells], len(ids)) + decay * weights
        joint = ahead[:, :-1, :, None] + moves + (score + behind)[:, 1:, None, :]
        joint = np.exp(joint - np.logaddexp(total[:, 1:, 0], total[:, 1:, 1])[:, :, None, None])
        moves_slope = joint[both].sum(axis=0) - pairs
        seen += slope**2
        moves_seen += moves_slope**2
        weights -= 0.4 * slope / np.sqrt(seen)
        moves -= 0.4 * moves_slope / np.sqrt(moves_seen)
    return ChainModel({f: float(weights[k]) for f, k in ids.items() if abs(weights[k]) > 1e-3}, moves)


def extract_main_text(pages: DataFrame, model: ChainModel) -> DataFrame:
    """The main text of every row of ``pages`` (page_id, url, html).

    Blocks of main text are joined by a line feed; white space inside a block is one space.
    Formulas stay in their sentences with all text of their markup, annotations included.
    Null and empty pages, and pages without main text, give an empty text.  Other columns are
    ignored.  Returns page_id, url, text, n_chars.
    """
    shared = pages.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            model = shared.value
            texts = ["\n".join(b.text for b in model.main_blocks(page_blocks(html.as_py() or "", model.weights)))
                     for html in batch.column(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string()),
                                              pa.array(list(map(len, texts)), pa.int64())], ["page_id", "url", "text", "n_chars"])

    return pages.select(F.col("page_id").cast("long"), "url", "html").mapInArrow(
        run, "page_id long, url string, text string, n_chars long")


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main texts of all pages, by a model trained on example pages."""
    model = train_extractor([example_page(seed) for seed in range(EXAMPLES)])
    return extract_main_text(read_table(spark, data_dir, "pages"), model)
