"""Document operators against brute-force versions on small made-up rows."""

from __future__ import annotations

import os
import random
import time
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from runledger.llm import html_text, language, ngram_join, ngram_lm, packing, sharding, source_mix, token_files
from runledger.workspace import new_folder

SCHEMA = "doc_id long, text string, lang string, source string, size string, rank int"
FRENCH, ENGLISH = "le chat dort dans la maison avec les enfants", "the cat sleeps in the house with the children"


def made_up_texts() -> list[str | None]:
    """Invented texts: odd ones, near copies, and one much longer than the rest."""
    random.seed(5)
    words = lambda base, n: " ".join(random.choices(base.split(), k=n))
    long = words(ENGLISH + " one two three four five six seven eight nine ten", 3000).split()
    near = [*long[:200], "changed", *long[201:400]]
    texts = [None, "", "  \n\t ", "12 34 !!", "Word", "a  b　 c", "tab\t  x\r\n y  ", "é  ñ 日本 語"]
    texts += ["a  <|endoftext|>  b<|endoftext|>\n<|endoftext|"]
    texts += [" ".join(long), " ".join(long[:400]), " ".join(near), " ".join(near).upper()]
    return texts + [words(FRENCH if i % 3 else ENGLISH, 5 + i) for i in range(40)] + ["same text again here ok"] * 5


@pytest.fixture(scope="module")
def rows():
    langs = lambda t: None if not t else "fr" if set(t.split()) & {"le", "chat", "dort", "dans", "la"} else "en"
    return [(i, t, langs(t), [None, "b", "a", "b"][i % 4], "x", i) for i, t in enumerate(made_up_texts())]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def words_of(text: str | None) -> list[str]:
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lowered)


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80), (1, 50)])
def test_similar_documents_match_all_pairs(documents, rows, size, percent):
    sets = {}
    for i, text, *_ in rows:
        words = words_of(text)
        sets[i] = {tuple(words[j : j + size]) for j in range(max(1, len(words) - size + 1))} if words else set()
    first = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    first[a] = first[b] = min(first[a], first[b])
    got = ngram_join.similar_documents(documents, size, percent, tile=4).collect()
    assert sorted(map(tuple, got)) == [(i, len(s), first[i]) for i, s in sets.items()]


def test_short_near_copies_are_found_by_any_of_their_blocks(spark):
    rows = []
    for i in range(2000):
        text = " ".join(f"w{i}x{j}" for j in range(4 + i % 2))
        rows += [(2 * i, text), (2 * i + 1, f"{text} goodbye")]  # many texts share the closing word
    got = ngram_join.similar_documents(spark.createDataFrame(rows, "doc_id long, text string"), 1, 80).collect()
    assert [r for r in got if r.component_id != r.doc_id - r.doc_id % 2] == []


def test_token_files_give_back_every_id(spark, documents, rows, tokenizer):
    manifest = token_files.write_token_files(documents, new_folder(spark, "token-files"))
    want, start = {}, 0
    for i, text, *_ in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        want[i], start = (start, ids.tobytes()), start + len(ids)
    assert {r.doc_id: (r.start, bytes(r.ids)) for r in token_files.read_token_files(manifest).collect()} == want
    some = token_files.read_token_files(manifest, [3, 8]).collect()
    assert {r.doc_id: (r.start, bytes(r.ids)) for r in some} == {i: want[i] for i in (3, 8)}


def test_a_damaged_frame_is_noticed(tmp_path):
    writer = token_files.TokenFileWriter(f"file://{tmp_path}/one.zst")
    writer.add(1, np.arange(1000))
    writer.close()
    data = bytearray((tmp_path / "one.zst").read_bytes())
    data[100] ^= 1
    (tmp_path / "two.zst").write_bytes(data)
    assert len(list(token_files.read_file(f"file://{tmp_path}/one.zst"))) == 1
    with pytest.raises(Exception):
        list(token_files.read_file(f"file://{tmp_path}/two.zst"))


def test_packing_places_every_token_once(documents, rows, tokenizer):
    pieces = packing.pack_documents(documents, 256).toPandas()
    for i, text, *_ in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        own = pieces[pieces.doc_id == i].sort_values("piece")
        assert own.length.sum() == len(ids) and (own.length.iloc[1:] == 256).all()
        assert [zlib.crc32(ids[s : s + n]) for s, n in zip(own.start, own.length)] == own.ids_crc32.tolist()
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert own.offset.tolist() == (own.length.cumsum() - own.length).tolist() and own.length.sum() <= 256
    assert pieces.sequence_id.nunique() <= -(-pieces.length.sum() // 256) + 1


def test_local_search_empties_a_bin():
    lengths = np.array([6, 2, 5, 3, 4])
    bins = packing.local_search([[0, 1], [2, 3], [4]], lengths, 10)
    assert len(bins) == 2 and sorted(i for b in bins for i in b) == list(range(5))
    assert max(lengths[b].sum() for b in bins) <= 10


@pytest.mark.parametrize("n", [0, 1, 2, 3, 12, 101, 1000])
def test_shuffle_is_a_permutation(spark, n):
    numbers = spark.range(n).withColumnRenamed("id", "n")
    got = [r.n for r in sharding.shuffled(numbers, "n", n, seed=4).collect()]
    assert sorted(got) == list(range(n))


def test_shards_are_even_and_gapless(documents):
    placed = sharding.shard_rows(documents.select("doc_id", F.lit(1).alias("row_index")), 7, [F.col("doc_id")]).toPandas()
    assert placed.groupby("shard").size().agg(["min", "max"]).diff().iloc[-1] <= 1
    assert all(sorted(g) == list(range(len(g))) for _, g in placed.groupby("shard").slot)


def test_mix_comes_near_its_targets(spark):
    rows = [(i, s, 1 + i * 37 % 90) for i in range(600) for s in ("a", "b", None) if s != "b" or i < 60]
    mixed = source_mix.mix_sources(spark.createDataFrame(rows, "doc_id long, source string, size long")).toPandas()
    assert len(mixed) == len(rows) and mixed.copies.between(0, 3).all()
    for _, own in mixed.groupby("source", dropna=False):
        assert abs((own["size"] * own.copies).sum() - own.target.iloc[0]) <= 0.01 * own.target.iloc[0]
    assert mixed[mixed.source == "b"].target.iloc[0] == 3 * mixed[mixed.source == "b"]["size"].sum()


def test_mix_takes_any_number_of_sources(spark):
    rows = spark.range(15000).select(
        F.col("id").alias("doc_id"), F.concat(F.lit("site-"), F.col("id") % 5000).alias("source"), (F.col("id") % 7 + 1).alias("size")
    )
    mixed = source_mix.mix_sources(rows).toPandas()
    assert len(mixed) == 15000 and mixed.copies.between(0, 3).all()
    own = mixed.assign(taken=mixed["size"] * mixed.copies).groupby("source").agg({"taken": "sum", "target": "first", "source_size": "first"})
    assert np.isclose(own.target.sum(), own.source_size.sum()) and ((own.taken - own.target).abs() <= 7).all()


def test_balance_meets_two_margins_at_once(spark):
    cells = spark.createDataFrame([("a", "x", 10), ("a", "y", 30), ("b", "x", 20), ("b", "y", 40)], "s string, l string, size long")
    s, l = source_mix.balance(cells, {"s": {"a": 60.0, "b": 40.0}, "l": {"x": 50.0, "y": 50.0}})
    taken = {(r.s, r.l): r["size"] * np.exp(s[r.s] + l[r.l]) for r in cells.collect()}
    assert np.isclose(taken["a", "x"] + taken["a", "y"], 60) and np.isclose(taken["a", "x"] + taken["b", "x"], 50)


def test_language_is_found_and_texts_without_letters_are_undetermined(documents, rows):
    model = language.learn_languages(documents)
    found = {r.doc_id: r.found for r in documents.select("doc_id", language.identified(F.col("text"), model).alias("found")).collect()}
    assert [found[i].lang for i in range(4)] == ["und"] * 4 and found[1].score == 0
    assert all(found[i].lang == lang and 0 <= found[i].score <= 1 for i, _, lang, *_ in rows[12:52])


def test_unlabelled_documents_keep_their_place(spark, documents):
    kept = corpus_pipeline.keep_known_languages(spark, documents.withColumn("lang", F.lit(None).cast("string")), "")
    assert kept.count() == documents.count() - 4


def test_language_model_base_score_is_exact(documents, rows, monkeypatch):
    monkeypatch.setattr(ngram_lm, "WORDS", 64)  # most words are rare then, and counted by the join
    got = {r.doc_id: r for r in ngram_lm.score_documents(documents, F.col("doc_id") % 3 != 0).collect()}
    counts = Counter(w for i, t, *_ in rows if i % 3 for w in [*words_of(t), None])
    total = sum(counts.values())
    for i, text, *_ in rows:
        tokens = [*words_of(text), None]
        base = sum(np.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in tokens)
        assert (got[i].n_tokens, got[i].train_tokens) == (len(tokens), total)
        assert got[i].n_known == sum(counts[w] > 0 for w in tokens) and np.isclose(got[i].base_score, base)
        assert got[i].score < 0


@pytest.mark.parametrize(("words", "pairs"), [(64, 1), (1 << 21, 1), (64, 256), (64, 1 << 23)])
def test_language_model_score_counts_pairs_of_any_frequency(documents, rows, monkeypatch, words, pairs):
    monkeypatch.setattr(ngram_lm, "WORDS", words)
    monkeypatch.setattr(ngram_lm, "PAIRS", pairs)  # 1: no pair is in the filter
    got = {r.doc_id: r.score for r in ngram_lm.score_documents(documents, F.col("doc_id") % 3 != 0).collect()}
    texts = {i: [None, *words_of(t), None] for i, t, *_ in rows}
    counts = Counter(w for i, t in texts.items() if i % 3 for w in t[1:])
    seen = Counter(p for i, t in texts.items() if i % 3 for p in zip(t, t[1:]))
    total, smoothing = sum(counts.values()), ngram_lm.SMOOTHING
    for i, text in texts.items():
        score = lambda factor: sum(
            np.log10((factor * seen[a, b] + smoothing * (counts[b] + 1) / (total + len(counts) + 1)) / (counts[a] + smoothing))
            for a, b in zip(text, text[1:])
        )
        least, most = (1, 1) if pairs == 1 else (0.7, 1.4)  # the filter gives counts to a factor of two
        assert score(least) - 1e-6 <= got[i] <= score(most) + 1e-6


def test_operators_take_an_empty_table(spark, nothing):
    assert ngram_join.similar_documents(nothing).count() == 0
    assert packing.pack_documents(nothing).count() == 0
    assert token_files.read_token_files(token_files.write_token_files(nothing, new_folder(spark, "t"))).count() == 0
    assert ngram_lm.score_documents(nothing, F.lit(True)).count() == 0
    assert sharding.shard_rows(nothing, 3, [F.col("doc_id")]).count() == 0
    assert source_mix.mix_sources(nothing.withColumn("size", F.lit(1).cast("long"))).count() == 0
    assert nothing.select(language.identified(F.col("text"), language.learn_languages(nothing))).count() == 0


@pytest.mark.parametrize(("page", "text"), [
    (None, ""), ("", ""), ("<nav>menu</nav>", ""), ("plain &amp; simple", "plain & simple"),
    ("<body><nav>m</nav><article><h1>T</h1><p>one\n two<p>three</article><footer>f</footer>", "T\none two\nthree"),
    ("<article><p>a &lt; b<div class='comments'><p>first!</div><p>end<script>x='<p>'</script></article>", "a < b\nend"),
])
def test_main_text(page, text):
    assert html_text.main_text(page) == text


STORY = "".join(f"<div>{'A long paragraph of the story, number %d. ' % i * 6}</div>" for i in range(4))


@pytest.mark.parametrize("page", [
    f"<body><nav>m</nav>{STORY}<article><h3>Next</h3><p>Read more</p></article></body>",
    f"<body><article><h3>Next</h3><p>Read more</p></article>{STORY}</body>",
])
def test_a_small_article_does_not_displace_the_story(page):
    text = html_text.main_text(page)
    assert text.count("A long paragraph") == 24 and "Read more" not in text


@pytest.mark.parametrize("names", ["content has-sidebar", "post no-sidebar"])
def test_a_part_of_a_class_name_is_no_furniture(names):
    page = f"<body><div class='{names}'>{STORY}</div><div>{'Another long region of text. ' * 9}</div></body>"
    assert html_text.main_text(page).count("A long paragraph") == 24


@pytest.mark.parametrize("names", ["comment-list", "comments-area", "sidebar-left", "ad-slot", "related-posts", "site-footer"])
def test_compound_names_of_furniture_are_left_out(names):
    extra = f"<div class='{names}'><p>Some words that do not belong to the story at all.</p></div>"
    for page in (f"<article>{STORY}{extra}</article>", f"<body><div>{STORY}</div>{extra}</body>"):
        text = html_text.main_text(page)
        assert text.count("A long paragraph") == 24 and "do not belong" not in text


def test_deep_nesting_takes_linear_time():
    def seconds(depth):
        start = time.perf_counter()
        assert html_text.main_text("<p><section>" + "<b>" * depth + "<div>x</div></i>" * depth).count("x") == depth
        return time.perf_counter() - start
    seconds(1000)
    assert seconds(40_000) < 40 * max(seconds(4_000), 0.01)


def test_a_wrapper_named_as_furniture_keeps_its_dense_text():
    page = f"<body><h1>Title</h1><div class='widget'>{STORY}<div class='comments'><p>first!</div></div></body>"
    text = html_text.main_text(page)
    assert text.count("A long paragraph") == 24 and "first!" not in text
    assert "Buy" not in html_text.main_text(f"<body>{STORY}<div class='ad-banner'>{'Buy this now. ' * 40}</div></body>")


def test_pipeline_stages_keep_the_columns_of_documents(spark, documents):
    docs, sizes = documents, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "")
        assert docs.columns == documents.columns
        sizes.append(docs.select("doc_id").distinct().count())
    assert sizes[0] == documents.count() - 4 and sizes[1] == sizes[0] - 6


def test_pipeline_packs_what_all_stages_keep(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    documents = spark.read.parquet(f"{root}/documents.parquet")
    packed = corpus_pipeline.run(spark, root).cache()
    kept = packed.select("doc_id").distinct()
    clean = documents.where(r"text RLIKE r'\p{L}'").join(ngram_join.similar_documents(documents).where("doc_id = component_id"), "doc_id", "left_semi")
    assert kept.exceptAll(clean.select("doc_id")).count() == 0
    sized = clean.select("doc_id", "source", source_mix.word_count(F.col("text")).alias("size"))
    rate = F.least(F.lit(1.0), F.first("target") / F.first("source_size"))
    due = source_mix.mix_sources(sized).groupBy("source").agg((rate * F.count("*")).alias("due"))
    left = clean.join(kept, "doc_id").groupBy("source").agg(F.count("*").alias("left"))
    assert due.join(left, "source", "left").where("coalesce(left, 0) < due - 2").count() == 0  # as many as each source's rate asks
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 2048").count() == 0


def test_long_columns_are_read_in_small_slices():
    import pyarrow as pa

    from runledger.llm.words import text_slices

    texts = ["é" * 50_000, None, "", "word " * 100_000] + ["a b"] * 200_000
    slices = list(text_slices(pa.array(texts)))
    assert b"".join(data.tobytes() for _, data, _ in slices) == "".join(t or "" for t in texts).encode()
    assert all(len(data) <= 300_000 or len(bounds) == 2 for _, data, bounds in slices)


def test_near_copies_are_gathered_in_few_groups(spark):
    """Made-up blocks: 400 copies of one text, each of which lost about half of its twelve blocks."""
    draw = random.Random(5)
    held = [(block, key) for key in range(400) for block in range(12) if draw.random() < 0.5]
    shared = spark.createDataFrame(held, "block long, set_key long")
    classes = shared.select("set_key", F.col("set_key").alias("first_id"), F.lit(1).alias("equal_blocks")).distinct()
    occupants = ngram_join._occupants(shared, classes)
    assert occupants.select("set_key").distinct().count() == classes.count()
    assert occupants.count() < 1.1 * classes.count()
