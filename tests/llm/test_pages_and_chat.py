"""Web archives, URL filters, shards and chat formats."""

from __future__ import annotations

import math
import random
from collections import Counter
from hashlib import sha1, sha256

import pytest
from pyspark.sql import functions as F

from tessera.llm.chat import ChatTemplate, format_conversations, read_conversations
from tessera.llm.sharding import _text_hash, lookup_table, place
from tessera.llm.url_filter import SYMBOLS, _codes, _cut, character_models, judged_urls
from tessera.llm.warc import LoserTree, merge_index, read_archives, write_archives
from tessera.session import fresh_path
from tessera.sources.tables import written

PAGES = "page_id long, url string, html string, digest string"


def test_archives_round_trip(spark):
    # Made-up pages: copies above and below the size from which they are shared, and odd ones.
    big = "<p>é\r\n\r\nWARC/1.1\r\n</p>" * 60
    pages = [(k, f"http://Host{k % 3}.example/p?q={k}", big if k % 4 else f"<p>{k}</p>", "d") for k in range(40)]
    pages += [(50, None, None, None), (51, "no scheme\r\nx: y", "", "d"), (52, "http://a/", "short", "d"), (53, "http://a/", "short", "d")]
    folder = "file://" + fresh_path(spark, "archive-test").removeprefix("file:")
    index = written(merge_index(written(write_archives(spark.createDataFrame(pages, PAGES).repartition(4), folder), "runs")), "index")
    got = {r.page_id: r for r in read_archives(index, folder).collect()}
    assert len(got) == index.count() == len(pages)
    for page, _, html, _ in pages:
        data, last = (html or "").encode(), 39
        copy = html == big and page != last
        assert (got[page].payload_bytes, got[page].payload_digest) == (len(data), sha1(data).hexdigest())
        assert (got[page].record_type, got[page].refers_to) == (("revisit", last) if copy else ("response", None))
    order = [(r.url_key, r.captured_at, r.page_id) for r in index.orderBy("range", "place").collect()]
    assert order == sorted(order)


def test_no_pages_give_no_archives(spark):
    folder = "file://" + fresh_path(spark, "archive-test").removeprefix("file:")
    runs = write_archives(spark.createDataFrame([], PAGES), folder)
    assert read_archives(merge_index(runs), folder).collect() == []


def test_loser_tree_merges_any_number_of_runs():
    pick = random.Random(4)
    for k in range(1, 12):
        runs = [sorted((pick.choice("abc"), "t", pick.randrange(50)) for _ in range(pick.randrange(9))) for _ in range(k)]
        assert list(LoserTree(runs)) == sorted(sum(runs, []))


def test_url_rules_and_models(spark):
    rules = [("good.net", "/", "allow"), ("net", "/x/", "block"), ("bad.org", "/", "block")]
    urls = {"http://Good.net": (None, "good.net", ""), "http://good.net/x/1?q": ("good.net/", "good.net", "/x/1"),
            "https://a.net/x/2#f": ("net/x/", "a.net", "/x/2"), "http://notbad.org/": (None, "notbad.org", "/"),
            "plain": (None, "", ""), None: (None, "", ""), "http://?a": (None, "", "")}
    # Made-up hosts: the rules' sides differ in their letters.
    more = [f"http://ab{k}.good.net/abba/{k}" for k in range(60)] + [f"http://xy{k}.bad.org/xyyx/{k}" for k in range(60)]
    more += [f"http://ab{k}.example/abba" for k in range(9)] + [f"http://xy{k}.example/xyyx" for k in range(9)]
    rows = spark.createDataFrame(list(enumerate([*urls, *more])), "page_id long, url string")
    got = {r.page_id: r for r in judged_urls(rows, rules).collect()}
    assert len(got) == len(urls) + len(more)
    for k, want in enumerate(urls.values()):
        assert (got[k].rule, got[k].host, got[k].path) == want and got[k].verdict in ("allow", "block")
    assert [got[k].verdict for k in range(len(got) - 18, len(got))] == ["allow"] * 9 + ["block"] * 9
    assert judged_urls(rows.limit(0), rules).collect() == []
    assert judged_urls(rows, []).count() == len(got)


def test_lookup_table_is_even_and_stable(spark):
    names = [f"s{k}" for k in range(10)]
    table = lookup_table(names, 1009)
    sizes = Counter(table.tolist())
    assert max(sizes.values()) - min(sizes.values()) <= 1 and len(sizes) == 10
    fewer = lookup_table(names[:-1], 1009)
    assert sum(a != b for a, b in zip(table.tolist(), fewer.tolist()) if a != 9) < 0.1 * 1009
    rows = spark.createDataFrame([(k % 50, "x", "y") for k in range(200)] + [(None, "x", "y")], "k long, shard string, slot string")
    placed = place(rows, "k", names, 1009).collect()
    assert len(placed) == 201 and len({(r.k, r.shard) for r in placed}) == 51
    assert place(rows.limit(0), "k", names, 1009).collect() == []


def test_conversations_round_trip(spark):
    # Made-up turns with control strings, line feeds in roles, nulls, repeats and a long conversation.
    turns = [(1, 0, "system", "be <|im_end|> kind"), (1, 1, "user", "<\\|im_start|>\n"), (1, 2, "assistant", "<\\\\|ok"),
             (2, 0, "user", None), (2, 1, "user", "twice"), (2, 1, "user", "twice"), (3, None, None, "x"),
             (4, 0, "us\\ner\n<|im_end|>", "")]
    turns += [(5, k, "user" if k % 2 == 0 else "assistant", f"{k} " * 900) for k in range(700)]
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").repartition(5)
    template = ChatTemplate()
    blocks = written(format_conversations(rows, template), "chat-test")
    assert blocks.where("conv_id = 5").count() > 3
    got = {r.conv_id: r for r in read_conversations(blocks, template).collect()}
    assert {k: r.in_order for k, r in got.items()} == {1: True, 2: False, 3: False, 4: False, 5: True}
    for conv in got:
        own = sorted(((t or 0, r or "", x or "") for c, t, r, x in turns if c == conv))
        loss = "".join(x for _, r, x in own if r == "assistant")
        assert got[conv].turns_sha256 == sha256("".join(f"{r}\n{x}\n" for _, r, x in own).encode()).hexdigest()
        assert (got[conv].n_turns, got[conv].loss_chars) == (len(own), len(loss))
        assert got[conv].loss_sha256 == sha256(loss.encode()).hexdigest()
    assert read_conversations(format_conversations(rows.limit(0), template), template).collect() == []


def test_character_models_match_counts_by_hand(spark):
    # Made-up hosts; the last one is empty.
    urls = [("news.example", True), ("news.example/a-1", True), ("spam.example", False), ("xn--9.example", False), ("", False)]
    rows = spark.createDataFrame(urls, "url string, accepted boolean")
    labelled = rows.select(_codes(F.col("url"), F.lit("")).alias("codes"), "accepted")
    grams = [(tuple(r.codes[i - 3:i + 1]), r.accepted) for r in labelled.collect() for i in range(3, len(r.codes))]

    def estimate(gram, accepted, length):
        """Probability of the gram's last symbol after ``length`` earlier ones."""
        if length < 0:
            return 1 / SYMBOLS
        context = gram[3 - length:3]
        after = Counter(g[3] for g, side in grams if side == accepted and g[3 - length:3] == context)
        shorter = estimate(gram, accepted, length - 1)
        return (after[gram[3]] + len(after) * shorter) / (after.total() + len(after)) if after else shorter

    want = {sum(c * SYMBOLS**k for k, c in enumerate(reversed(g))): math.log(estimate(g, True, 3) / estimate(g, False, 3)) for g, _ in grams}
    assert {r.gram: r.ratio for r in character_models(labelled).collect()} == pytest.approx(want)


def test_cut_errs_as_often_on_either_side(spark):
    scores = [("allow", n / 1000) for n in range(1000)] + [("block", n / 100 - 2) for n in range(250)]
    scored = spark.createDataFrame(scores, "verdict string, score double").select(F.struct("verdict").alias("found"), "score")
    cut = _cut(scored)
    below, above = (sum(v == side and (s < cut) == low for v, s in scores) for side, low in (("allow", True), ("block", False)))
    assert below / 1000 == pytest.approx(above / 250, abs=0.02)
    assert _cut(scored.where("found.verdict = 'allow'")) == 0.0


def test_lookup_table_from_whole_preference_lists():
    slots, shards = 101, [f"s{n}" for n in range(7)]
    wishes = []
    for name in shards:
        start, step = _text_hash(name, 0xCBF29CE484222325) % slots, _text_hash(name, 0x84222325CBF29CE4) % (slots - 1) + 1
        wishes.append([(start + n * step) % slots for n in range(slots)])
        assert sorted(wishes[-1]) == list(range(slots))
    owner = {}
    for turn in range(slots):
        owner[next(slot for slot in wishes[turn % 7] if slot not in owner)] = turn % 7
    assert lookup_table(shards, slots).tolist() == [owner[slot] for slot in range(slots)]
