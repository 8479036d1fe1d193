"""Corpus operators against brute force, the tokenizers library, and round trips, on small made-up rows."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tablewise.llm import language_model, near_copies, repeats
from tablewise.llm.chat import format_conversations, read_conversations
from tablewise.llm.exact_copies import group_contents, mark_copies
from tablewise.llm.language import fit_language_model, identify_language
from tablewise.llm.language_model import score_texts
from tablewise.llm.near_copies import near_copy_groups
from tablewise.llm.packing import OpenSequences, cut_documents, pack_pieces
from tablewise.llm.quality import fit_quality_model, score_quality, text_features
from tablewise.llm.repeats import remove_repeats
from tablewise.llm.tokens import load_tokenizer_json
from tablewise.llm.trie_bpe import decode_ids, encode_texts
from tablewise.llm.vector_links import link_vectors

RANDOM = random.Random(3)
WORDS = ["".join(RANDOM.choices("abcdeé", k=RANDOM.randrange(2, 8))) for _ in range(300)]
PASSAGE = " ".join(RANDOM.choices(WORDS, k=60))
DOCS = "doc_id long, text string, lang string, score string"


def sample_texts():
    """Made-up texts with copies, near copies, a shared passage, and odd cases."""
    texts = [None, "", "  \n", "a", "12 34", "<|endoftext|> x  <|endoftext|>", "x" * 9000, "don't  stop\n\n now 🎉🎉"]
    for _ in range(25):
        words = RANDOM.choices(WORDS, k=RANDOM.randrange(20, 200))
        texts += [" ".join(words), " ".join(words), "\n".join(words)]
        words[5] = "changed"
        texts.append(" ".join(words) + (" " + PASSAGE if len(texts) % 3 else ""))
    return texts


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(sample_texts()))


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "xx" if i % 2 else None, "kept") for i, t in texts.items()], DOCS).repartition(3)


@pytest.fixture(scope="module")
def encode():
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(load_tokenizer_json())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_open_sequences_close_the_fullest():
    sequences = OpenSequences(10, 2)
    assert [sequences.place(n) for n in (6, 3, 4, 7)] == [(0, 0), (0, 6), (1, 0), (2, 0)]
    assert sequences.place(1) == (2, 7)  # the first, with one place left, was closed


def test_packing_keeps_all_ids(docs, texts, encode):
    rows = pack_pieces(cut_documents(docs, capacity=64), capacity=64).collect()
    for i, text in texts.items():
        pieces = sorted((r.piece, r.start, r.length, bytes(r.ids)) for r in rows if r.doc_id == i)
        assert b"".join(p[3] for p in pieces) == np.array([*encode(text), 0], "<u4").tobytes()
        assert all(p[2] == 64 for p in pieces[1:])
    ends = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 64


def test_trie_encoding_equals_the_library(docs, texts, encode):
    encoded = encode_texts(docs)
    assert {r.doc_id: r.ids for r in encoded.collect()} == {i: encode(t) for i, t in texts.items()}
    assert {r.doc_id: r.text for r in decode_ids(encoded).collect()} == {i: t or "" for i, t in texts.items()}


def test_copies(docs, texts):
    groups = {}
    for i, text in texts.items():
        groups.setdefault("".join((text or "").split()), []).append((-len(text or ""), i))
    want = {i: (min(g)[1], len(g), i == min(g)[1]) for g in groups.values() for _, i in g}
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in mark_copies(docs, table_bytes=2000).collect()} == want


def test_contents_spill_even_with_equal_hashes():
    contents = [bytes([n % 7]) * 50 for n in range(100)]
    found = dict(group_contents([(n, 5, c) for n, c in enumerate(contents)], most_bytes=200))
    assert len(found) == 100 and len(set(found.values())) == 7
    assert all(contents[n] == contents[first] for n, first in found.items())


@pytest.mark.parametrize("words", [2, 5])
def test_near_copies(docs, texts, words):
    sets, group = {}, {i: i for i in texts}
    for i, text in texts.items():
        found = (text or "").lower().split()
        width = min(words, len(found))
        sets[i] = {tuple(found[j : j + width]) for j in range(len(found) - width + 1)} if found else set()
    for _ in range(3):
        for i in texts:
            for j in texts:
                common = len(sets[i] & sets[j])
                if common and 100 * common >= 80 * len(sets[i] | sets[j]):
                    group[i] = group[j] = min(group[i], group[j])
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in near_copy_groups(docs, words).collect()} == {i: (len(sets[i]), group[i]) for i in texts}


def test_near_copies_in_large_nodes(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "NODE_DOCUMENTS", 2)  # three documents are too many to compare at once
    chosen, rows = random.Random(5), []
    for group in range(250):
        words = [f"w{chosen.randrange(10**6)}" for _ in range(1000)]
        relative = [f"{w}x" if n % 50 == 0 else w for n, w in enumerate(words)]  # similarity 0.82
        rows += [(3 * group + n, " ".join(w)) for n, w in enumerate((words, [*words, "end"], relative))]
    found = {r.doc_id: r.component_id for r in near_copy_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {i: i - i % 3 for i, _ in rows}


def test_places_of_a_frequent_anchor_are_not_held():
    taken = []

    def batches():
        for n in range(20):
            taken.append(n)
            place = np.arange(n * 10_000, (n + 1) * 10_000)
            columns = {"doc_id": place, "position": place % 50, "first": place % 50, "last": place % 50, "anchor": place * 0 + 7, "around": place, "settled": place < 0}
            yield pa.record_batch([pa.array(c) for c in columns.values()], list(columns))

    found = repeats._settle(batches())
    rows = next(found).num_rows
    assert len(taken) < 5
    assert rows + sum(b.num_rows for b in found) == 200_000


@pytest.mark.parametrize("lost_bits", [0, 60, 63])
def test_windows_sort_right_when_hashes_collide(monkeypatch, lost_bits):
    monkeypatch.setattr(repeats, "_CODES", repeats._CODES << np.uint64(lost_bits))
    chosen = np.random.default_rng(lost_bits)
    for _ in range(30):
        count = int(chosen.integers(1, 40))
        parts = [bytearray(b"ab" * 84)[: chosen.integers(100, 169)] for _ in range(count)]
        for part in parts:
            for _ in range(chosen.integers(0, 3)):
                part[chosen.integers(0, len(part))] = chosen.integers(97, 100)
        groups, offsets = np.sort(chosen.integers(0, 4, count)), chosen.integers(20, 22, count)
        seen, want = set(), []
        for number, part in enumerate(parts):
            for start in range(len(part) - 99):
                window = groups[number], offsets[number] - start, bytes(part[start : start + 100])
                want += [(number, start)] * (window in seen)
                seen.add(window)
        found = repeats.repeated_windows(groups, offsets, [bytes(p) for p in parts])
        assert sorted(zip(*(x.tolist() for x in found))) == want


@pytest.mark.parametrize("limits", [{}, {"held_places": 1}])
def test_repeated_bytes_go(docs, texts, limits):
    seen, want = set(), {}
    for i, text in texts.items():
        raw = (text or "").encode()
        gone = bytearray(len(raw))
        for at in range(len(raw) - 99):
            if raw[at : at + 100] in seen:
                gone[at : at + 100] = b"\1" * 100
            seen.add(raw[at : at + 100])
        want[i] = bytes(b for b, g in zip(raw, gone) if not g)
    assert {r.doc_id: bytes(r.kept_bytes) for r in remove_repeats(docs, **limits).collect()} == want


def test_vector_links(spark):
    random_vectors = np.random.default_rng(1).normal(size=(40, 8))
    rows = [(i, (random_vectors[i % 40] + 0.05 * (i // 40)).tolist(), i % 2) for i in range(160)]
    rows += [(200, None, 1), (201, [0.0] * 8, 1), (202, [math.nan] * 8, 1), (203, rows[0][1], None), (204, [None] * 8, 0)]
    found = {r.vec_id: (r.n_links, r.component_id) for r in link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v, _ in rows[:160]}
    links = {i: [j for j in unit if j != i and i % 2 == j % 2 and unit[i] @ unit[j] >= 0.93] for i in unit}
    assert all(found[i][0] == len(links[i]) for i in unit)
    assert all(found[i][1] == found[j][1] <= i for i in unit for j in links[i])
    assert all(found[i] == (0, i) for i in range(200, 205))


def test_labels_with_commas_are_not_components(spark):
    rows = [(1, [2.0], "a,1.0"), (2, [1.0, 2.0], "a"), (3, [1.0, 2.0], "a")]
    found = link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label string"))
    assert {r.vec_id: (r.n_links, r.component_id) for r in found.collect()} == {1: (0, 1), 2: (1, 2), 3: (1, 2)}


def test_vector_links_across_blocks(spark):
    random = np.random.default_rng(2)
    centres = random.normal(size=(60, 12))
    vectors = centres[np.arange(5000) % 60] + 0.28 * random.normal(size=(5000, 12))
    rows = [(i, v.tolist(), "a" if i % 3 else "b") for i, v in enumerate(vectors)]
    found = {r.vec_id: r.n_links for r in link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label string")).collect()}
    units = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    second = np.arange(5000) % 3 == 0
    linked = (units @ units.T >= 0.93) & (second[:, None] == second)
    assert found == dict(enumerate((linked.sum(axis=1) - 1).tolist()))


def test_language_model_scores(spark):
    rows = [(1, "a b a b A c", True), (2, "a b d", True), (3, None, True)] + [(10 + n, w, False) for n, w in enumerate(["a", "b", "c", "d", "zz", "", "b zz a"])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, learn boolean")
    for buckets in (1, 3, 40):
        scored = {r.doc_id: r for r in score_texts(docs, F.col("learn"), buckets=buckets).collect()}
        tokens = {i: [*(text or "").lower().split(), None] for i, text, _ in rows}
        counts = Counter(t for i, _, learn in rows if learn for t in tokens[i])
        total, words = sum(counts.values()), len(counts)
        for i, found in tokens.items():
            base = sum(math.log10((counts[t] + 0.5) / (total + 0.5 * (words + 1))) for t in found)
            row = scored[i]
            assert (row.n_tokens, row.n_known, row.train_tokens) == (len(found), sum(t in counts for t in found), total)
            assert math.isclose(row.base_score, base) and row.score < 0
        assert scored[1].score > scored[1].base_score


def test_language_model_without_learned_documents(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    found = {r.doc_id: (r.n_known, r.train_tokens, r.score) for r in score_texts(docs, F.lit(False)).collect()}
    assert found == {1: (0, 0, 0.0), 2: (0, 0, 0.0)}  # the unknown word is the only one


def test_next_words_are_a_distribution():
    texts = ["a b a b a c", "a b d " * 200, "", "c a a d"]
    batch = pa.record_batch([pa.array(range(len(texts)), pa.int64()), pa.array(texts)], ["doc_id", "text"])
    counted = list(language_model._gather(language_model._count_tokens(1)([batch])))
    totals, customers = [], np.zeros(1 << 16)
    for _ in range(5):
        (sums,) = language_model._sweep(totals, 16, 5)(counted)
        context, tables, seated = (c.to_numpy() for c in sums.columns)
        after = np.zeros(1 << 16)
        after[context[:-1]], customers[context[:-1]] = tables[:-1], seated[:-1]
        totals.append(language_model.Totals(after, after.sum(), tables[-1]))
    known = np.frombuffer(counted[0]["known"][0].as_py(), np.uint64)
    assert len(known) == 5
    for before in [*known, np.uint64(12345 << 40)]:
        columns = {"docs": np.arange(6, dtype=np.uint16), "words": np.r_[known, np.uint64(77)], "runs": np.ones(6, np.uint32), "before": np.full(6, before >> np.uint64(32), np.uint32), "doc": np.arange(6, dtype=np.uint16)}
        part = {"bucket": 0, "group": 1, "ids": b"", **dict.fromkeys(language_model._COUNTS), **{n: c.tobytes() for n, c in columns.items()}}
        counts = {**dict.fromkeys(part), **counted[0].to_pylist()[0]}
        (scored,) = language_model._score(totals, customers, 16, 5)([pa.RecordBatch.from_pylist([{n: row[n] for n in part} for row in (counts, part)])])
        chances = 10 ** np.frombuffer(scored["sums"][0].as_py()).reshape(4, -1)[0]
        assert (chances > 0).all() and math.isclose(chances.sum(), 1)


def test_tables_follow_their_distribution():
    chosen, discount = np.random.default_rng(3), 0.8
    chances = {1: {1: 1.0}}  # weight of all seatings of n customers by number of tables
    for n in range(1, 6):
        last = chances[n]
        chances[n + 1] = {t: last.get(t - 1, 0) + last.get(t, 0) * (n - discount * t) for t in range(1, n + 2)}
    for weight in (0.1, 2.0):
        drawn = language_model.draw_tables(np.full(100_000, 6), np.full(100_000, weight), discount, chosen)
        want = np.array([chances[6][t] * weight**t for t in range(1, 7)])
        assert np.abs(np.bincount(drawn.astype(int), minlength=7)[1:] / 100_000 - want / want.sum()).max() < 0.01
        # The approximation for large groups goes on where the exact draw ends.
        most = language_model.EXACT_CUSTOMERS
        exact, near = (language_model.draw_tables(np.full(20_000, n), np.full(20_000, weight * 10), discount, chosen) for n in (most, most + 1))
        assert abs(exact.mean() - near.mean()) < 0.05 * exact.mean()


def test_conversations_round_trip(spark):
    # Made-up turns that hold the template's control strings.
    tricky = ["\\### assistant: </turn> ok", " </turn>\n### user: x", "####\\", "", None, " 🎉 \n"]
    rows = [(1, n, "assistant" if n % 2 else "us:er", t) for n, t in enumerate(tricky)] + [(None, None, None, None)]
    read = {r.conv_id: r for r in read_conversations(format_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))).collect()}
    assert [tuple(t) for t in read[1].turns] == [(r[2], r[3] or "") for r in rows[:6]]
    assert read[1].loss_text == "".join(t or "" for t in tricky[1::2])
    assert [tuple(t) for t in read[None].turns] == [("", "")]


def test_classifiers(spark):
    rows = [(i, ("the cat and the dog " if i % 2 else "le chat et le chien ") * 3 + "!!" * (i % 3 == 0), "en" if i % 2 else "fr", "x") for i in range(60)]
    docs = spark.createDataFrame([*rows, (90, "the chatte", None, "x"), (91, "12", "en", "x"), (92, None, "en", "x")], DOCS)
    found = {r.doc_id: r.lang_pred for r in identify_language(docs, fit_language_model(docs.where("doc_id < 40"))).collect()}
    assert all(found[i] == lang for i, _, lang, _ in rows) and found[91] == found[92] == "und"
    labels = spark.createDataFrame([(i, int(i % 3 != 0)) for i in range(40)], "doc_id long, label int")
    scored = {r.doc_id: r for r in score_quality(docs, fit_quality_model(docs, labels)).collect()}
    assert all(scored[i].predicted == int(i % 3 != 0) for i in range(60)) and 0 <= scored[92].score <= 1


def test_quality_is_learned_from_all_pairs(spark):
    """The loss over all pairs of a better and a worse text is smallest at the weights; texts are made up for the test."""
    texts = [("!" * (i % 4) + " word" * (i % 7) + "?X 9"[: i % 5]) for i in range(90)]
    labels = np.array([int(i % 4 + i % 7 > 3 + i % 3) for i in range(90)])
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = fit_quality_model(docs, spark.createDataFrame(list(enumerate(labels.tolist())), "doc_id long, label int"))
    x = np.clip((np.stack([text_features(t) for t in texts]) - model.centre) / model.spread, -8, 8)
    gaps = (x[labels == 1][:, None] - x[labels == 0]).reshape(-1, x.shape[1])
    slope = 1e-3 * model.weights - (gaps / (1 + np.exp(gaps @ model.weights))[:, None]).mean(axis=0)
    assert np.abs(slope).max() < 1e-5
    assert ((x @ model.weights) < model.cut).sum() <= (labels == 0).sum() <= ((x @ model.weights) <= model.cut).sum()


@pytest.mark.parametrize("before, after", [("", ""), ("a\n", "b"), ("a", "<|endoftext|>"), ("", "\n\nb  c")])
def test_very_long_white_space(spark, encode, before, after):
    text = before + " " * 1_200_000 + after
    piece = spark.createDataFrame([(1, text)], "doc_id long, text string")
    ids = b"".join(r.ids for r in cut_documents(piece).orderBy("piece").collect())
    assert np.frombuffer(ids, "<u4").tolist() == [*encode(text), 0]


def test_letters_count_alike_at_every_length(spark):
    """Rare words of a small language are kept next to a large one; texts are made up for the test."""
    large = [(i, " ".join(f"w{'abcdefghij'[i % 10]}{'klmnopqrst'[j % 10]}x" for j in range(200)), "aa") for i in range(300)]
    model = fit_language_model(spark.createDataFrame([*large, (900, "zutq onlyonce", "bb"), (901, None, "cc"), (902, "x", None)], "doc_id long, text string, lang string"))
    assert model.languages == ["aa", "bb"]
    texts = ["m² " * 49, "m² " * 50, "² " * 49, "² " * 50, "onlyonce", "12 _", None]
    found = identify_language(spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string"), model)
    got = [r.lang_pred for r in found.orderBy("doc_id").collect()]
    assert got[0] == got[1] != "und" and got[2:] == ["und", "und", "bb", "und", "und"]


def test_repeats_stage_keeps_columns_of_any_name(spark):
    rows = [(i, PASSAGE + f" {i}", i, "a", "b", "c", "d") for i in range(3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_bytes long, removed string, spans string, _id string, row string")
    got = {r.doc_id: r for r in corpus_pipeline.without_repeats(spark, docs, "").collect()}
    assert got[0].text == rows[0][1] and len(got[1].text) < len(PASSAGE)
    assert {(r.n_bytes == r.doc_id, *r[3:]) for r in got.values()} == {(True, "a", "b", "c", "d")}


def test_pipeline_stages(spark, docs, texts):
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, "")
        assert after.columns == docs.columns, name
        assert 0 < after.count() <= docs.count()
        assert stage(spark, docs.limit(0), "").count() == 0, name


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    for result in (mark_copies(none), near_copy_groups(none), remove_repeats(none), pack_pieces(cut_documents(none)), encode_texts(none), score_texts(none, F.lit(True))):
        assert result.count() == 0
    assert link_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
