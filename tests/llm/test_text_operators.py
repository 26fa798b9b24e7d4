"""Per-text operators against the tokenizers library, brute force and
made-up texts, with null, empty and repeated rows among them."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import tempfile
import time
import zlib
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tablewright.llm import archive, bpe, compression, encoding, language, licenses, packing, quality, wrappers
from tablewright.llm.folds import held_out

TEXTS = [None, "", "a", "  two   spaces\n\n and\tlines ", "It's <|endoftext|> ÀÉ œuvre 日本 😀 123", "word " * 5000, "same text", "same text"]


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def as_bytes(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents, with extra columns named like results."""
    return spark.createDataFrame([(i, text, "x", 1.0) for i, text in enumerate(TEXTS)], "doc_id long, text string, ids string, score double").repartition(3)


def test_archive_gives_back_the_ids_in_order(spark, docs):
    path = tempfile.mkdtemp(prefix="tw-archive-") + "/archive"
    archive.write_archive(docs, path, vocabulary("byte_bpe_50k.json"))
    library = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    start = 0
    for i, row in enumerate(archive.read_archive(spark, path).orderBy("start").collect()):
        ids = as_bytes([*library.encode(TEXTS[i] or "", add_special_tokens=False).ids, archive.END_OF_DOCUMENT])
        assert (row.doc_id, row.start, row.n_tokens, bytes(row.ids)) == (i, start, len(ids) // 4, ids)
        start += row.n_tokens
    assert i == len(TEXTS) - 1


def test_byte_pairs_match_the_library(docs):
    library = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    for row in bpe.encode_and_decode(docs, vocabulary("byte_bpe_50k.json")).collect():
        ids = library.encode(TEXTS[row.doc_id] or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        assert (row.n_tokens, row.ids_sha256, row.decoded_sha256) == (len(ids), hashlib.sha256(as_bytes(ids)).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest())


def test_long_words_merge_like_the_library():
    path = vocabulary("byte_bpe_50k.json")
    library, codec = Tokenizer.from_file(path), bpe.codec(open(path, encoding="utf-8").read())
    rng = np.random.default_rng(6)
    for word in ["x" * 50_001, *("".join(rng.choice(list("aeinrstoé"), n)) for n in (1, 2, 40, 256, 257, 3000))]:
        ids = library.encode(word, add_special_tokens=False).ids
        assert codec.merge_long(word.encode()) == codec.merge(word.encode()) == ids


def test_packing_places_every_token_once(docs):
    library = Tokenizer.from_file(vocabulary("word_bpe_49k.json"))
    rows = packing.pack_documents(docs, vocabulary("word_bpe_49k.json"), capacity=64).collect()
    ids = {i: [*library.encode(text or "", add_special_tokens=False).ids, packing.END_OF_DOCUMENT] for i, text in enumerate(TEXTS)}
    for row in rows:
        assert row.start == 64 * row.piece and row.ids_crc32 == zlib.crc32(as_bytes(ids[row.doc_id][row.start : row.start + row.length]))
    assert sum(row.length for row in rows) == sum(map(len, ids.values()))
    ends: dict[int, int] = {}
    for row in sorted(rows, key=lambda row: (row.sequence_id, row.offset)):
        assert row.offset == ends.get(row.sequence_id, 0)
        ends[row.sequence_id] = row.offset + row.length
    assert max(ends.values()) <= 64


@pytest.mark.parametrize("seed", range(5))
def test_packing_plan_is_near_the_lower_bound(seed):
    lengths, counts = np.unique(np.random.default_rng(seed).integers(1, 4097, 5000) // (1 + seed) + 1, return_counts=True)
    histogram = {min(4096, int(n)): int(c) for n, c in zip(lengths, counts)}
    plan = packing.plan_packing(histogram)
    assert plan.ranks == histogram
    assert plan.sequences <= 1.04 * sum(n * c for n, c in histogram.items()) / 4096 + 1


def test_compression_rules(docs):
    rows = {row.doc_id: row for row in compression.compression_rules(docs).collect()}
    assert (rows[0].n_words, rows[0].base_failed, rows[0].kept) == (0, True, False)
    assert (rows[5].n_words, rows[5].n_repeat_words) == (5000, 5000) and not rows[5].kept
    assert compression.repeated_window_words(b"a b c d a b c".split()) == 6
    rng = np.random.default_rng(1)
    prose = " ".join("".join(rng.choice(list("etaoinshr"), rng.integers(2, 9))) for _ in range(400))
    judge = lambda text: compression.assess(text, compression.zstandard.ZstdCompressor(level=compression.LEVEL))[compression.COLUMNS.index("kept")]
    noise = " ".join(rng.bytes(12).hex().upper() + chr(0x4E00 + rng.integers(0, 20000)) * 9 for _ in range(5))
    assert judge(prose) and not judge((prose[:600] + " ") * 12) and not judge(noise)


@pytest.mark.parametrize("encode", [base64.b64encode, bytes.hex], ids=["base64", "hexadecimal"])
@pytest.mark.parametrize("size,width", [(450, 8), (900, 12), (3_000, 40), (6_000, 76), (40_000, 76), (200_000, 76)])
def test_encoded_data_is_no_prose(encode, size, width):
    # Random bytes, encoded for the test, in more than 50 lines.
    data = encode(np.random.default_rng(size).bytes(size))
    data = (data if isinstance(data, str) else data.decode())[:size]
    text = "\n".join(data[i : i + width] for i in range(0, size, width))
    row = dict(zip(compression.COLUMNS, compression.assess(text, compression.zstandard.ZstdCompressor(level=compression.LEVEL))))
    assert not row["base_failed"] and not row["kept"]


def test_quality_votes_tell_marks_from_prose():
    rng = np.random.default_rng(2)
    words = lambda: ["".join(rng.choice(list("etaoinshr"), 5)) for _ in range(80)]
    good, bad = [" ".join(words()) for _ in range(60)], ["### ".join(words()) for _ in range(60)]
    counts = np.array([quality.term_counts(text) for text in good + bad])
    labels = np.array([1] * 60 + [0] * 60)
    model = quality.fit_quality(counts[::2], labels[::2])
    assert ((model.score(counts[1::2]) >= quality.LEAST_SCORE) == labels[1::2]).all()
    assert 0 <= model.score(np.array([quality.term_counts(None)]))[0] <= 1


def test_labelled_documents_are_not_gathered_outside_tasks(spark, monkeypatch):
    docs = spark.createDataFrame([(i, f"{'prose' if i % 2 else '#$%'} number {i} " * 20) for i in range(200)], "doc_id long, text string")
    labels = docs.selectExpr("doc_id", "cast(doc_id % 2 as int) as quality")
    monkeypatch.setattr(type(docs), "toPandas", lambda rows: pytest.fail("rows came to the driver"))
    model = quality.learn_quality(docs, labels)
    assert len(model.labels) > 100 and 0 < model.labels.mean() < 1
    nothing = quality.learn_quality(docs, labels.filter("false"))
    assert len(nothing.labels) == 0 and nothing.score(np.zeros((1, quality.TERMS))).tolist() == [0.5]


def test_quality_votes_tell_texts_that_differ_only_in_their_words():
    rng = np.random.default_rng(8)
    words = ["".join(rng.choice(list("etaoinshr"), 5)) for _ in range(120)]
    texts = [" ".join(rng.choice(part, 80)) for part in (words[:60], words[60:]) for _ in range(200)]
    counts, labels = np.array([quality.term_counts(text) for text in texts]), np.repeat([1, 0], 200)
    model = quality.fit_quality(counts[::2], labels[::2])
    assert ((model.score(counts[1::2]) >= quality.LEAST_SCORE) == labels[1::2]).mean() > 0.97


def test_language_of_texts_and_chain_marginals():
    rng = np.random.default_rng(3)
    draw = lambda letters: " ".join("".join(rng.choice(list(letters), 4)) for _ in range(60))
    model = language.fit_languages([draw("aeiou") for _ in range(20)] + [draw("bcdfg") for _ in range(20)], ["v"] * 20 + ["c"] * 20)
    found = model.predict([draw("aeiou"), draw("bcdfg"), None, "12 !!", draw("bcdfg") + " " + draw("aeiou") * 3])
    assert [lang for lang, _ in found] == ["v", "c", "und", "und", "v"]
    scores, steps = rng.random((23, 3)) + 0.1, rng.random((3, 3)) + 0.1
    forward, backward = [scores[0]], [np.ones(3)]
    for now, after in zip(scores[1:], scores[:0:-1]):
        forward.append(forward[-1] @ steps * now)
        backward.append(steps @ (after * backward[-1]))
    expected = np.array(forward) * np.array(backward[::-1])
    first = np.arange(23) == 0
    assert np.allclose(language.marginals(scores, first, steps)[0], expected / expected.sum(axis=1, keepdims=True))


def test_license_phrases_and_misspelt_notices():
    exact = licenses.scan("Code, Licensed under the\nApache-License, Version 2.0! CC BY")
    assert exact[:6] == (11, 2, 4, 9, "apache,cc-by", "apache,apache-2.0,cc-by")
    misspelt = licenses.scan("x Relesed under the MIT Licnse y")
    assert misspelt[1:6] == (0, None, None, "", "mit") and 0.8 < misspelt[6] < 1
    for text, label in [("the GNU General Public Licence v3", "gpl"), ("Apache Licence 2.0", "apache")]:
        other_spelling = licenses.scan(text)
        assert other_spelling[1:6] == (0, None, None, "", label) and 0.9 < other_spelling[6] < 1
    assert licenses.scan("Licenced under the Apache License, Version 2.0")[4:6] == ("apache", "apache,apache-2.0")
    assert licenses.scan(None) == (0, 0, None, None, "", "", 0.0, [])


def test_main_text_of_pages(spark):
    # Made-up pages of one host.
    page = lambda body: f"<html><head><title>t</title></head><body><nav><ul><li>Home<li>More</ul></nav><div class='cookie-notice'>OK?</div>{body}<aside>Also</aside><footer>&copy;</footer><script>'</p>'</script></body>"
    article = "<article><h1>T &amp; U</h1><p>One  <b>tw</b>o<p>Three<div class=comments><p>First!</div></article>"
    rows = [(1, "http://h.example/a", page(article)), (2, "http://h.example/b", page("<article><h1>V</h1></article>")), (3, None, None), (4, "http://g.example", "")]
    got = {row.page_id: (row.text, row.n_chars) for row in wrappers.extract_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {1: ("T & U\nOne two\nThree", 19), 2: ("V", 1), 3: ("", 0), 4: ("", 0)}


def body_texts(spark, bodies: list[str]) -> list[str]:
    """Main texts of pages of one host, each given from its body on."""
    rows = [(i, "http://h.example/", f"<html>{body}</html>") for i, body in enumerate(bodies)]
    return [row.text for row in wrappers.extract_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).orderBy("page_id").collect()]


def test_one_host_has_pages_with_and_without_a_marked_article(spark):
    # Made-up pages of two templates.
    marked = "<body><div class=date>Today</div><article><p>One</article></body>"
    assert body_texts(spark, [marked, "<body><nav>Home</nav><div class=content><p>Two</div></body>"]) == ["One", "Two"]


@pytest.mark.parametrize(
    "body",
    [
        "<body class='single-post has-sidebar'><header>Site</header><article>{}</article><div class=sidebar>Also</div></body>",
        "<body class=no-sidebar><main class=with-comments><div class=related><article>Teaser</article></div>{}</main></body>",
        "<body><article class='post comments-open'>{}<section><article class=comment>First!</article></section></article></body>",
        "<body><div class='layout sidebar-left'><article>{}</article></div><div class=menu>Home</div></body>",
        "<body><main><div class=sidebar-left><article>{}</article></div></main></body>",
        "<body class=no-sidebar><div class='page no-sidebar'>{}</div><div class=comments><article>Me</article></div></body>",
    ],
)
def test_layout_classes_do_not_hide_the_text(spark, body):
    # Made-up pages.
    text = "<p>A long enough text</p>"
    assert body_texts(spark, [body.format(text)])[0] == "A long enough text"


def test_template_text_in_articles_goes(spark):
    # Made-up pages: only by comparing them can the repeated lines be told from the articles.
    line = "Read our guide to everything"
    page = "<body><article><h1>Title {0}</h1><p>{1}</p><p>Text number {0}" + " and more of it {0}" * 9 + "</p></article></body>"
    text = lambda i: f"Text number {i}" + f" and more of it {i}" * 9
    assert body_texts(spark, [page.format(i, line) for i in range(9)]) == [f"Title {i}\n{text(i)}" for i in range(9)]
    # One page alone can't show what is template, and copies of one page aren't template either.
    assert body_texts(spark, [page.format(1, line)]) == [f"Title 1\n{line}\n{text(1)}"]
    assert set(body_texts(spark, [page.format(1, line)] * 9)) == {f"Title 1\n{line}\n{text(1)}"}


@pytest.mark.parametrize("page,text", [
    ("<div>" * 3_000 + "deep" + "</div>" * 3_000 + "<p>after", "deep\nafter"),
    ("<p>" + "<a " * 100_000, None), ("<p>x<!" + "<!" * 100_000, "x"), ("<a \"x' " * 50_000, None),
    ("".join(f"<div class={chr(97 + i % 26)}{chr(97 + i // 26 % 26)}{chr(97 + i // 676)}>t{i}</div>" for i in range(8_000)), "\n".join(f"t{i}" for i in range(8_000))),
], ids=["deep", "open tags", "declarations", "quotes", "many blocks"])
def test_odd_pages_take_little_time(page, text):
    started = time.monotonic()
    found = wrappers.align(wrappers.page_wrapper(page), wrappers._load(wrappers._dump(wrappers.page_wrapper(page))))
    got = wrappers.article_text(page, wrappers.article_paths(found))
    assert text is None or got == text
    assert time.monotonic() - started < 30


def test_common_places_rise_in_both():
    assert wrappers.common_places(list("abcad"), list("xbacda")) in ([(1, 1), (2, 3), (4, 4)], [(0, 2), (2, 3), (3, 5)], [(1, 1), (2, 3), (3, 5)], [(0, 2), (2, 3), (4, 4)])
    assert wrappers.common_places([], ["a"]) == []


def test_other_short_licence_names_are_not_mistaken():
    for name in ("MPL", "MS", "MIR", "NIT", "BIT"):
        assert licenses.scan(f"Released under the {name} license")[5] == ""
    assert licenses.scan("Licensed under the Apache License, Version 1.1")[5] == "apache"
    assert licenses.scan("licensed under CC BY ND")[5] == "cc-by,cc-by-nd"


def test_misspelt_notices_are_found_as_by_a_full_search():
    draw = random.Random(6)
    for notice in licenses.notices() * 8:
        letters = bytearray(notice.text)
        for _ in range(draw.randint(0, notice.edits)):
            at = draw.randrange(1, len(letters) - 1)
            letters[at : at + draw.randint(0, 1)] = draw.choice([b"", b"x", b"e"])
        words = b" some words before " + bytes(letters) + b" and after "
        full = [found for other in licenses.notices() for found in other.pattern.finditer(words) if licenses.naming_words(found.group()) == other.names]
        got = licenses.find_notices(words)
        assert bool(got) == bool(full), words


def test_learnt_limits_reject_bad_texts_and_keep_good_ones(spark, sf_mid):
    docs, labels = [spark.read.parquet(f"{sf_mid}/{name}.parquet") for name in ("documents", "labels")]
    rows = compression.document_compression(spark, sf_mid).join(labels, "doc_id").filter(held_out("doc_id") & ~F.col("base_failed")).toPandas()
    kept = rows.groupby("quality")["kept"].mean()
    assert kept[1] > 0.97 and kept[0] < 0.6 and len(rows) > 50
    assert compression.learn_limits(docs, labels.limit(0)).greatest(5_000, 3.0) == 3.0


@pytest.fixture(scope="module")
def hidden_texts(spark):
    """Documents of which 100 compress far better than the rest."""
    # Made-up texts of one length. The hashes of the 100 ids come last.
    draw = random.Random(4)
    words = ["".join(draw.choices("abcdefghij", k=7)) for _ in range(3_000)]
    usual, dense = " ".join(draw.choices(words, k=128)), " ".join(draw.choices(words[:40], k=128))
    ids = [row.id for row in spark.range(4_000).orderBy(F.xxhash64("id").desc()).collect()]
    return spark.createDataFrame([(i, dense if place < 100 else usual) for place, i in enumerate(ids)], "doc_id long, text string")


def test_limits_are_learnt_from_all_good_documents(spark, hidden_texts):
    docs = hidden_texts
    learnt = compression.learn_limits(docs, docs.select("doc_id", F.lit(1).alias("quality")))
    assert compression.compression_rules(docs, learnt).filter("not base_failed and ratio > 2.7").count() == 100
    assert compression.compression_rules(docs, learnt).filter("kept and ratio > 2.7").count() == 100


def test_pipeline_keeps_texts_like_any_good_document(spark, hidden_texts, tmp_path):
    hidden_texts.select("doc_id", F.lit(1).alias("quality"), F.lit(0).alias("toxic")).write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.keep_prose(spark, hidden_texts, str(tmp_path)).count() == 4_000


def test_pipeline_learns_from_documents_that_were_dropped(spark, hidden_texts, tmp_path):
    hidden_texts.select("doc_id", F.lit(1).alias("quality"), F.lit(0).alias("toxic")).write.parquet(f"{tmp_path}/labels.parquet")
    hidden_texts.write.parquet(f"{tmp_path}/documents.parquet")
    dense = F.col("text") == hidden_texts.groupBy("text").count().orderBy("count").first().text
    left = hidden_texts.filter(~dense).unionByName(hidden_texts.filter(dense).limit(2))
    assert corpus_pipeline.keep_prose(spark, left, str(tmp_path)).count() == 3_902


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_texts_put_together_from_words_have_the_librarys_ids(name):
    # Made-up texts with white space of all kinds in a row.
    content = Path(vocabulary(name)).read_text("utf-8")
    tokenizer, encode, draw = Tokenizer.from_str(content), encoding.library_encoder(content), random.Random(3)
    parts = [" ", " ", " ", "\n", "\t", "\xa0", "\x1c", "a", "Foo", "12", "'s", ",", "é", "日本", "word" * 20]
    for _ in range(5_000):
        text = "".join(draw.choices(parts, k=draw.randint(0, 10)))
        assert np.frombuffer(encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


def test_new_words_are_encoded_once_and_long_ones_not_kept():
    asked = []
    words = encoding.TextEncoder(encoding.BYTE_LEVEL_PIECES, lambda piece: asked.append(piece) or piece.encode())
    for text in ("one two, two", "two one, two", "and " + "x" * 1_000):
        assert words.encode(text) == text.encode()
    assert sorted(asked) == sorted(["one", " two", ",", "two", " one", "and", " " + "x" * 1_000]) and max(map(len, words)) < 10


def test_single_documents_of_an_archive(spark, tmp_path):
    docs = spark.createDataFrame([(i % 90, f"text {i} " * (i % 7)) for i in range(100)] + [(None, "x")], "doc_id long, text string")
    path = str(tmp_path / "archive")
    archive.write_archive(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    everything = sorted((row.doc_id, bytes(row.ids)) for row in archive.read_archive(spark, path).filter("doc_id in (3, 88)").collect())
    assert sorted((row.doc_id, bytes(row.ids)) for row in archive.read_documents(spark, path, [3, 88, 4_000]).collect()) == everything and len(everything) == 3
    assert archive.read_documents(spark, path, []).count() == 0
