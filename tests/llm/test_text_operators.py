"""Text operators on small made-up tables, against brute force, round trips and held-out pages."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cardlens.llm import (
    byte_bpe, decontamination, html_extraction, line_dedup, quality_classifier, quality_rules, sharding, simhash,
    token_counts, token_files,
)
from cardlens.llm.html_blocks import blocks_of
from cardlens.llm.queries import tokenizer
from cardlens.llm.sample_pages import sample_page

#: Extra columns whose names the operators also use for their own.
SCHEMA = "doc_id long, text string, row string, place long, p long, found string, ids string, shard int, quality int"
RANKS, WORDS, BYTES = "byte_bpe_multi_50k.tiktoken", "word_bpe_49k.json", "byte_bpe_50k.json"


def made_up_texts() -> list[tuple]:
    """Invented texts: null, empty, blank, long, repeated and near copies, ids null and repeated."""
    pick = random.Random(4)
    words = [f"{a}{b}" for a in "ba co du fe gi ho ju".split() for b in "lan mer nis pot rux".split()]
    passage = " ".join(pick.choices(words, k=60))
    texts = [None, "", " \n\t ", "one", "Two words", "x" * 5000, "\x1c a\x85b 12's <|endoftext|> é日本😀\n\n  end "]
    for i in range(12):
        own = [" ".join(pick.choices(words, k=pick.randint(1, 40))) for _ in range(6)]
        texts.append("\n".join([*own[:3], passage, *own[3:]]) if i % 2 else "\n".join(own))
    texts += [texts[7], texts[7], texts[8].replace("lan", "lam", 1), " ".join(pick.choices(words, k=30_000))]
    rows = [(i, t) for i, t in enumerate(texts)] + [(None, texts[9]), (3, "one")]
    return [(i, t, "r", 7, 8, "f", "i", 9, 1) for i, t in rows]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_texts(), SCHEMA).repartition(3, "doc_id").cache()


def test_rule_measures_match_brute_force(docs):
    judged = quality_rules.judge(docs).collect()
    assert len(judged) == docs.count()
    for r in judged:
        text = r.row.text or ""
        words = re.findall("[^\x20\x09-\x0d]+", text)
        lines = [x for x in text.split("\n") if re.search("[^\x20\x09-\x0d]", x)]
        windows = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
        inside = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(inside))
        assert r.base_failed == (len(words) < 50 or 100 * len(inside) > 50 * len(words))
        assert not (r.base_failed and r.kept)


def test_votes_outweigh_one_broken_rule():
    # Made-up patterns: the third rule votes at random, the others agree.
    patterns = {(1, 1, 1): 450, (1, 1, -1): 450, (-1, -1, 1): 50, (-1, -1, -1): 50}
    prior, weights = quality_rules.estimate(patterns, 3)
    odds = {p: prior + sum(w[v] for w, v in zip(weights, p)) for p in patterns}
    assert odds[1, 1, -1] > 0 > odds[-1, -1, 1]


def test_encoding_equals_the_library_and_decodes_to_the_same_bytes(docs):
    encoding = byte_bpe.read_ranks(open(tokenizer(RANKS), "rb").read())
    encoded = byte_bpe.encode_documents(docs, tokenizer(RANKS)).withColumn(
        "both", byte_bpe.encode_and_decode(docs, "text", tokenizer(RANKS)))
    for r in encoded.withColumn("raw", byte_bpe.decode(docs, "ids", tokenizer(RANKS))).collect():
        assert np.frombuffer(r.ids, "<u4").tolist() == encoding.encode_ordinary(r.text or "")
        assert bytes(r.raw) == (r.text or "").encode()
        assert (r.both["ids"], r.both["decoded"]) == (r.ids, r.raw)


def test_token_counts_equal_the_library(docs):
    whole = Tokenizer.from_file(tokenizer(WORDS))
    for r in docs.select("text", token_counts.count_tokens(docs, tokenizer(WORDS)).alias("n")).collect():
        assert r.n == len(whole.encode(r.text or "", add_special_tokens=False).ids)


def test_token_files_hold_every_document_in_order(spark, docs):
    folder = token_files.write_to_new_folder(docs, tokenizer(BYTES))
    rows = token_files.read_tokens(spark, folder).withColumn("crc", token_files.crc32_of_ids())
    found = token_files.with_starts(rows).orderBy("start").collect()
    whole, start = Tokenizer.from_file(tokenizer(BYTES)), 0
    texts = sorted(((r.doc_id is not None, r.doc_id or 0, r.text is not None, r.text or "") for r in docs.collect()))
    for r, (_, _, _, text) in zip(found, texts, strict=True):
        ids = [*whole.encode(text, add_special_tokens=False).ids, 2]
        assert (r.start, r.n_tokens, r.ids, r.crc) == (start, len(ids), ids, zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


@pytest.mark.parametrize("block_bytes", [1 << 20, 300])
def test_benchmark_search_matches_brute_force(spark, docs, block_bytes):
    texts = [r.text for r in docs.collect() if r.text and len(r.text.split()) > 60]
    items = [(1, " ".join(texts[0].split()[5:30])), (2, texts[1].upper()), (3, "two WORDS"), (4, None), (5, "zz " * 12),
             (2, texts[1].upper())]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.find_benchmark(docs, benchmark, block_bytes=block_bytes)
    for r in found.select("text", "found", decontamination.words_inside(F.col("found.spans")).alias("n")).collect():
        words, hit, occur = decontamination.words_of(r.text), set(), set()
        for item, text in items:
            pattern = decontamination.words_of(text)
            n = min(10, len(pattern))
            windows = {tuple(pattern[i:i + n]) for i in range(len(pattern) - n + 1)} if n else set()
            for i in range(len(words) - n + 1):
                if tuple(words[i:i + n]) in windows:
                    hit.update(range(i, i + n))
                    occur.add(str(item))
        assert (r.found.n_words, r.n, sorted(r.found["items"])) == (len(words), len(hit), sorted(occur))


def test_later_copies_of_line_runs_go(docs):
    cleaned = line_dedup.remove_repeated_lines(docs).collect()
    assert len(cleaned) == docs.count()
    seen_passage = 0
    passage = next(r.row.text for r in cleaned if r.row.doc_id == 8).split("\n")[3]
    for r in cleaned:
        before, after = (r.row.text or "").split("\n"), (r.text or "").split("\n")
        seen_passage += passage in after
        if r.n_deleted == 0:
            assert r.text == r.row.text
        assert sum(bool(x.split()) for x in before) - sum(bool(x.split()) for x in after) == r.n_deleted
    assert seen_passage == 1
    copies = [r for r in cleaned if r.row.doc_id in (19, 20)]
    assert all(r.n_deleted == r.n_lines > 0 for r in copies)


def test_fingerprint_groups_match_brute_force(docs):
    grouped = simhash.group_near_duplicates(docs).collect()
    assert len(grouped) == docs.count()
    prints = [int(r.fingerprint, 16) for r in grouped]
    root = list(range(len(prints)))
    for i, a in enumerate(prints):
        for j, b in enumerate(prints[:i]):
            if (a ^ b).bit_count() <= 4:
                root = [root[j] if x == root[i] else x for x in root]
    for i, r in enumerate(grouped):
        ids = [g.row.doc_id for g, x in zip(grouped, root) if x == root[i] and g.row.doc_id is not None]
        assert r.component_id == min(ids, default=None)
    assert sum(r.stays for r in grouped) == len(set(root))


def test_close_fingerprints_are_linked_whatever_bits_differ(spark):
    pick = random.Random(8)
    base = [pick.getrandbits(64) for _ in range(40)]
    flipped = [b ^ sum(1 << k for k in pick.sample(range(64), n)) for b in base for n in (1, 2, 3, 4)]
    signed = [(int(np.uint64(p).astype(np.int64)),) for p in {*base, *flipped}]
    from cardlens.operators.components import components
    links = simhash.near_links(spark.createDataFrame(signed, "p long"))
    roots = {r.node: r.root for r in components(links).collect()}
    for i, b in enumerate(base):
        group = {roots[int(np.uint64(p).astype(np.int64))] for p in (b, *flipped[4 * i:4 * i + 4])}
        assert len(group) == 1


def test_shards_are_balanced_and_keep_equal_texts_together(docs):
    rows = sharding.shard_documents(docs.where("length(text) < 3000 OR text IS NULL"), 3).collect()
    sizes = Counter()
    for r in rows:
        sizes[r.shard] += r.size
    assert max(sizes.values()) - min(sizes.values()) < max(r.size for r in rows)
    for shard in sizes:
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))
    assert all(len({r.shard for r in rows if r.text_crc32 == crc}) == 1 for crc in {r.text_crc32 for r in rows})


def test_partial_partitions_combine_over_levels(spark):
    groups = spark.range(300).select(F.col("id").alias("item"), (F.col("id") * 37 % 101 + 1).alias("size"))
    placed = sharding.balance(groups, 4, fan_in=40).join(groups, "item").groupBy("shard").agg(F.sum("size")).collect()
    assert len(placed) == 4 and max(r[1] for r in placed) - min(r[1] for r in placed) <= 202


def test_block_labels_on_unseen_pages():
    model, wrong, total = html_extraction.trained(), 0, 0
    for seed in range(9_000_000, 9_000_150):  # the model learns from other seeds
        markup, main = sample_page(seed)
        blocks = blocks_of(markup)
        assert len(blocks) == len(main)
        wrong += int((html_extraction.label([blocks], model)[0] != np.array(main)).sum())
        total += len(main)
    assert wrong <= 0.01 * total


def test_main_text_of_odd_pages(spark):
    page = ("<html><head><title>T</title><script>var a='</p>';</script></head><body><nav><ul><li><a href=/>Home</a></ul></nav>"
            "<article><h1>A &amp; B</h1><p>First <b>bo</b>ld\n  line<br>goes on.<p>Second &lt;one&gt;.</article>"
            "<div class='comments'><p>Nice read, thanks.</p></div><footer>&copy; site</footer></body></html>")
    pages = spark.createDataFrame([(1, page), (2, None), (3, ""), (4, "<div class='ad'")], "page_id long, html string")
    found = {r.page_id: r.t for r in pages.select("page_id", html_extraction.main_text(pages).alias("t")).collect()}
    assert found == {1: "A & B First bold line goes on. Second <one>.", 2: "", 3: "", 4: ""}


LINE = "Long words of the article go on and on in this paragraph with many more of them. "


@pytest.mark.parametrize("article", [
    f"<article><h1>T</h1><p>{LINE * 2}</p><ul><li>one</li><li>two words</li></ul><p>{LINE}</p></article>",
    f"<article><h1>T</h1><ul><li>{LINE}</li><li>{LINE * 2}</li></ul></article>",
    f"<article><p>{LINE}</p><table><tr><th>Name</th><th>Size</th></tr><tr><td>a</td><td>12</td></tr></table></article>",
    f"<div><p>{LINE * 5}</p><p>{LINE * 6}</p><p>{LINE * 4}</p></div>",
    f"<table><tr><td><h1>T</h1><p>{LINE * 3}</p><p>{LINE * 2}</p></td></tr></table>",
    f"<article><h1>T</h1><blockquote><p>{LINE}</p></blockquote><p>{LINE * 30}</p></article>",
], ids=["list", "long list", "table", "plain div", "layout table", "quote and long paragraph"])
def test_every_block_of_an_article_stays(article):
    before = "<title>T</title><nav><ul><li><a href=/>Home</a></li><li><a href=/n>News</a></li></ul></nav>"
    after = "<div class='comments'><p>Nice read, thanks.</p></div><footer>&copy; site</footer>"
    blocks, inside = blocks_of(before + article + after), blocks_of(article)
    kept = html_extraction.label([blocks], html_extraction.trained())[0]
    assert [b.text for b, main in zip(blocks, kept) if main] == [b.text for b in inside]


def test_long_pages_are_read_in_stretches(monkeypatch):
    model, pages = html_extraction.trained(), [blocks_of(sample_page(seed)[0]) for seed in range(8_000_000, 8_000_020)]
    whole = html_extraction.label(pages, model)
    monkeypatch.setattr(html_extraction, "BLOCKS_AT_ONCE", 7)
    for page, labels in zip(html_extraction.label(pages, model), whole, strict=True):
        assert page.tolist() == labels.tolist()


@pytest.mark.parametrize("tag", [
    "<svg class='a > b' />", "<svg/>", "<svg viewBox='0 0 9 9'><path d='M0'/><text>no</text></svg>", "<SVG\n/>",
    "<svg-icon name='x'></svg-icon>", "<object-view></object-view>", "<template-x>", "<script src='/x'>no</script>"])
def test_text_after_drawings_and_custom_elements_stays(tag):
    page = f"<p>Before.</p>{tag}<p>After.</p><svg><path/></svg><p>End.</p>"
    assert [b.text for b in blocks_of(page)] == ["Before.", "After.", "End."]


def test_quality_scores_on_held_out_labels(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs, labels = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("documents", "labels"))
    scored = quality_classifier.score_documents(docs, labels.where("doc_id % 2 = 0"), ["lang", "source", "n_chars"])
    rows = (scored.select("doc_id", F.col("quality.probability").alias("p"))
            .join(labels.where("doc_id % 2 = 1"), "doc_id").collect())
    assert sum((r.p >= 0.5) == (r.quality == 1) for r in rows) >= 0.95 * len(rows)


def test_rare_documents_take_part_in_co_training(spark):
    # Made-up texts: words that no label covers stand in 30 documents of each known source, among 3,000 others.
    pick, rows = random.Random(6), []

    def add(n: int, words: str, source: str | None) -> None:
        for _ in range(n):
            rows.append((len(rows), " ".join(pick.choices(words.split(), k=30)), source))

    add(20, "lan mer nis", "a")
    add(20, "pot rux sol", "b")
    add(30, "tavo wim yest", "a")
    add(30, "zorp quix jalm", "b")
    for i in range(3_000):
        add(1, "lan mer nis pot rux sol", f"other {i % 7}")
    add(1, "tavo wim yest", None)
    add(1, "zorp quix jalm", None)
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    labels = spark.createDataFrame([(i, int(i < 20)) for i in range(40)], "doc_id long, quality int")
    scored = quality_classifier.score_documents(docs, labels, ["source"], sample_rows=40)
    good, bad = (r.quality.by_text for r in scored.orderBy(F.desc("doc_id")).limit(2).orderBy("doc_id").collect())
    assert good > 0.8 and bad < 0.2


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    labels = spark.createDataFrame([], "doc_id long, quality int")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert quality_rules.judge(none).count() == 0
    assert line_dedup.remove_repeated_lines(none).count() == 0
    assert simhash.group_near_duplicates(none).count() == 0
    assert sharding.shard_documents(none, 3).count() == 0
    assert decontamination.remove_contaminated(docs, benchmark).count() == docs.count()
    scored = quality_classifier.score_documents(docs, labels, ["row", "place"])
    assert {r.quality.probability for r in scored.collect()} == {0.5}
    folder = token_files.write_to_new_folder(none, tokenizer(BYTES))
    assert token_files.with_starts(token_files.read_tokens(spark, folder)).count() == 0
