"""Quality grades, benchmark matches, tokens and main text."""

from __future__ import annotations

import random
import time
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from sentencepiece import SentencePieceNormalizer, sentencepiece_model_pb2

from tessera.llm import decontaminate
from tessera.llm.example_pages import example_page
from tessera.llm.main_text import extract_main_text, page_blocks, train_extractor
from tessera.llm.pieces import Normaliser, PieceEncoder, encode_texts, read_model
from tessera.llm.quality import grade_documents, train_grades


def test_grades_are_learnt_and_apply_to_odd_rows(spark, odd_docs, no_docs):
    # Made-up ratings: every "bad" word costs a grade.
    pick = random.Random(1)
    rows = []
    for k in range(900):
        grade = k % 3
        words = [f"w{pick.randrange(400)}" for _ in range(pick.randint(3, 80))] + pick.sample(["bad1", "bad2"], 2 - grade)
        pick.shuffle(words)
        rows.append((k, " ".join(words), grade))
    docs = spark.createDataFrame(rows, "doc_id long, text string, grade int")
    model = train_grades(docs, docs.where("doc_id < 600").select("doc_id", "grade"), levels=3)
    held = {r.doc_id: r for r in grade_documents(docs.where("doc_id >= 600"), model, top=2).collect()}
    assert np.mean([round(held[k].expected_grade) == g for k, _, g in rows[600:]]) > 0.9
    assert np.mean([held[k].kept == (g == 2) for k, _, g in rows[600:]]) > 0.9
    odd = grade_documents(odd_docs, model, top=1).collect()
    assert len(odd) == 13 and all(0 <= r.tail_probability <= 1 for r in odd)
    assert grade_documents(no_docs, model, top=1).collect() == []
    assert not train_grades(docs, docs.select("doc_id", "grade").limit(0), levels=3).weights.any()


def _edits(passage, text):
    """Fewest edits that turn the passage into a part of the text."""
    row = [0] * (len(text) + 1)
    for i, c in enumerate(passage, 1):
        last, row = row, [i] + [0] * len(text)
        for j, d in enumerate(text, 1):
            row[j] = min(last[j - 1] + (c != d), last[j] + 1, row[j - 1] + 1)
    return min(row)


def test_passages_with_edits_are_found(spark):
    # Made-up passages, hidden in random text after 0 to 14 random edits.
    pick = random.Random(2)
    words = lambda n: " ".join("".join(pick.choices("abcdefgh", k=pick.randint(1, 7))) for _ in range(n))
    items = [(k, words(pick.choice([6, 12, 30]))) for k in range(20)]
    docs, want = [], set()
    for k in range(120):
        item, passage = pick.choice(items)
        changed = list(passage.upper() if k % 2 else passage)
        for _ in range(k % 15):
            at = pick.randrange(len(changed))
            changed[at:at + pick.choice([0, 1, 1])] = pick.choice(["", "z", "q"])
        text = words(pick.randint(0, 40)) + " " + "".join(changed) + "\n" + words(pick.randint(0, 40))
        docs.append((k, text))
        if _edits(passage, text.lower().replace("\n", " ")) <= decontaminate._budget(len(passage)):
            want.add((k, item))
    found = decontaminate.benchmark_matches(spark.createDataFrame(docs, "doc_id long, text string"),
                                            spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == want and len(want) > 40
    for r in found:
        part = dict(docs)[r.doc_id][r.start:r.end].lower().replace("\n", " ")
        assert _edits(dict(items)[r.item_id], part) == r.edits


def test_short_passages_and_repeated_characters(spark):
    line = "-" * 400
    items = [(1, "ab c"), (2, "seventh gate"), (3, "seventh gates"), (4, line), (5, line + " end of the table " + "=" * 90)]
    docs = [(1, "so ab c."), (2, "cab c"), (3, "the seventh gate"), (4, "the sev3nth gates"), (5, "-" * 1_000_000),
            (6, "x " * 50 + line + " text between " * 40 + line), (7, "-" * 390 + " end of the table " + "=" * 80), (8, "---")]
    found = Counter((r.doc_id, r.item_id) for r in decontaminate.benchmark_matches(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")).collect())
    assert found == {(1, 1): 1, (3, 2): 1, (3, 3): 1, (4, 3): 1, (5, 4): 1, (6, 4): 2, (7, 4): 1, (7, 5): 1}


def test_passages_in_long_and_odd_texts(spark, odd_docs, no_docs, monkeypatch):
    monkeypatch.setattr(decontaminate, "BLOCK", 10)      # one pass per passage
    items = spark.createDataFrame([(1, "same text twice"), (2, None), (3, "abc"), (4, "word word word word")], "item_id long, text string")
    found = Counter(r.doc_id for r in decontaminate.benchmark_matches(odd_docs, items).collect())
    assert found[3] == found[4] == 1 and found[7] >= 1 and not found[6]
    assert decontaminate.benchmark_matches(no_docs, items).collect() == []
    assert decontaminate.benchmark_matches(odd_docs, items.limit(0)).collect() == []


def test_tokens_equal_the_library_and_spans_cover_the_text(odd_docs, no_docs):
    library = sentencepiece.SentencePieceProcessor(model_proto=read_model())
    texts = Counter((r.doc_id, r.text or "") for r in odd_docs.collect())
    for r in encode_texts(odd_docs, read_model()).collect():
        text = next(t for d, t in texts if d == r.doc_id and library.encode(t, add_eos=True) == r.ids)
        texts[(r.doc_id, text)] -= 1
        assert r.decoded == library.decode(r.ids)
        size = len(text.encode())
        assert r.begins[-1] == r.ends[-1] == size and all(0 <= a <= b <= size for a, b in zip(r.begins, r.ends))
        covered = np.zeros(size + 1, int)
        np.add.at(covered, r.begins, 1)
        np.add.at(covered, r.ends, -1)
        assert (np.cumsum(covered)[:size] > 0).all()
    assert not +texts
    assert encode_texts(no_docs, read_model()).collect() == []


def test_pieces_are_projected_to_their_source():
    text = "Café für 5 €"
    ids, begins, ends = PieceEncoder(read_model()).encode(text)
    library = sentencepiece.SentencePieceProcessor(model_proto=read_model())
    for i, a, b in zip(ids[:-1].tolist(), begins, ends):
        if not library.is_byte(i):
            assert text.encode()[a:b].decode().strip() == library.id_to_piece(i).strip("▁")


@pytest.mark.parametrize("rule", ["nmt_nfkc", "nfkc_cf"])
def test_character_maps_normalise_like_the_library(rule):
    library = SentencePieceNormalizer(rule_name=rule)
    model = sentencepiece_model_pb2.ModelProto()
    model.ParseFromString(library.serialized_model_proto())
    normalise = Normaliser(model.normalizer_spec)
    for text in ["  Ａｂｃ  ①② é ﬁn　x ", "ß​Ça  ", "", " ", "½ ｶﾞ 株式会社㍿"]:
        found = normalise(text.encode())
        assert found.text.decode() == library.normalize(text)
        assert len(found.begins) == len(found.ends) == len(found.text)
    found = normalise("a ﬁ".encode())
    at = found.text.index(b"fi")
    assert set(zip(found.begins[at:at + 2], found.ends[at:at + 2])) == {(2, 5)}    # both letters come from the ligature


def test_main_text_of_unseen_layouts(spark):
    model = train_extractor([example_page(k) for k in range(800)])
    right = total = 0
    for k in range(50_000, 50_200):
        html, main = example_page(k)
        blocks = page_blocks(html)
        kept = {b.text for b in model.main_blocks(blocks)}
        right += sum((b.text in kept) == (b.text in main) for b in blocks)
        total += len(blocks)
    assert right / total > 0.95
    # A made-up page with references, white space, hidden parts and unclosed tags.
    page = ("<html><body><nav><ul><li><a href=x>Home</a></ul></nav><article><h1>One &amp; two</h1><p>First\n  <b>line</b> of "
            "it.<p>Next &eacute;&#33;</p><script>var p = '<p>no</p>'</script></article><footer>&copy; us</footer></body></html>")
    rows = spark.createDataFrame([(1, "u", page, "x"), (2, None, None, "y"), (None, "u", "", None), (4, "u", "<p", "")],
                                 "page_id long, url string, html string, text string")
    got = {r.page_id: r for r in extract_main_text(rows, model).collect()}
    assert got[1].text == "One & two\nFirst line of it.\nNext é!" and got[1].n_chars == len(got[1].text)
    assert got[2].text == got[None].text == "" and len(got) == 4
    assert extract_main_text(rows.limit(0), model).collect() == []


def test_a_head_may_be_left_open():
    # Made-up pages; </head>, and <body> too, may be left out.
    head = "<html><head><meta charset=utf-8><title>No</title><style>p {}</style><noscript><p>No</p></noscript>\n"
    for rest in ("<body><p>One<p>Two", "<p>One</p><p>Two</p>", "One<p>Two", "<b>One</b><div>Two</div>", "</head><body>One<p>Two"):
        assert [b.text for b in page_blocks(head + rest)] == ["One", "Two"]
        assert all("tag head" not in b.around.features for b in page_blocks(head + rest))
    assert [b.text for b in page_blocks("<head><noscript><link><body><p>One")] == ["One"]


def test_broken_markup_keeps_the_text_around_it():
    # Made-up pages with sections and declarations that no browser knows.
    for odd in ("<![foo[ x ]]>", "<![if !IE]>", "<![endif]>", "<![CDATA[ x ]]>", "<!x y>", "<?php x ?>", "</ >", "<!>", "<![>", "<!-- x -->"):
        assert [b.text for b in page_blocks(f"<p>One</p>{odd}<p>Two</p>")] == ["One", "Two"], odd
        page_blocks("<p>One" + odd[:-1])
    pick = random.Random(4)
    pieces = ["<", ">", "!", "[", "]", "--", "/", "?", "p", "a href='", '"', "&", "#", "x;", " ", "CDATA", "script", "DOCTYPE", "="]
    for _ in range(3000):
        page_blocks("".join(pick.choices(pieces, k=30)))


@pytest.mark.parametrize("nested", ["<div>", "<span>", "<h1>", "<p><b>", "<div class='a{}'>", "</i><b>", "<a><li>"])
def test_time_grows_in_step_with_nesting(nested):
    page = "<body>" + "".join(nested.format(k) + "x " for k in range(100_000))
    begin = time.process_time()
    blocks = page_blocks(page, {"tag div", "name a"})
    assert "".join(b.text for b in blocks).replace(" ", "") == "x" * 100_000
    assert time.process_time() - begin < 20


def test_formulas_stay_in_their_sentence():
    # A made-up sentence with presentation markup, content markup and a source annotation.
    page = ("<body><p>Let <math><semantics><mrow><mi>x</mi><mo>=</mo><mfrac><mn>1</mn><mn>2</mn></mfrac></mrow><annotation-xml>"
            "<apply><eq/><ci> x</ci><cn> 0.5</cn></apply></annotation-xml><annotation> x=1/2</annotation></semantics></math> hold.")
    assert [b.text for b in page_blocks(page)] == ["Let x=12 x 0.5 x=1/2 hold."]
