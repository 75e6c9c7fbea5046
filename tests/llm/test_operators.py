"""Corpus operators against plain-Python versions, over the given documents and over odd rows made up here."""

from __future__ import annotations

import hashlib
import math
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from tests.llm.helpers import ODD_TEXTS, SCHEMA, WORD, lower, near_groups, odd_rows, shingles
from tripline.llm import (
    components,
    fingerprints,
    licenses,
    line_dedup,
    mixing,
    pieces,
    quality_classifier,
    quality_rules,
    queries,
    sharding,
    similarity_join,
    token_files,
)
from pyspark.sql import functions as F

from tripline.llm.text import words
from tripline.session import checkpoint_root, checkpointed


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def given(request, spark, tables):
    folder = tables(request.param)
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    return folder, texts


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(odd_rows(), SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


def line_key(line):
    return lower(line.strip(" \t\n\x0b\f\r"))


def test_shared_lines_removed(spark, given):
    folder, texts = given
    found = by_id(queries.shared_lines_removed(spark, folder))
    docs = Counter(k for t in texts.values() for k in {line_key(x) for x in (t or "").split("\n")})
    for i, text in texts.items():
        lines = (text or "").split("\n")
        kept = [x for x in lines if not line_key(x) or docs[line_key(x)] < 10]
        digest = hashlib.sha256("\n".join(kept).encode()).hexdigest()
        assert (found[i].n_lines, found[i].n_dropped, found[i].kept_sha256) == (len(lines), len(lines) - len(kept), digest)


def test_common_lines_in_odd_rows(odd, empty):
    out = line_dedup.drop_common_lines(odd, min_docs=4)
    assert out.count() == odd.count() and line_dedup.drop_common_lines(empty).count() == 0
    assert line_dedup.drop_common_lines(odd, min_docs=2).where("text = 'other'").count() == 0
    assert {r.text for r in line_dedup.drop_common_lines(odd, min_docs=3).where("doc_id = 8").collect()} == {ODD_TEXTS[8]}


def test_mix_meets_targets(spark, given):
    folder, texts = given
    source = {r.doc_id: r.source for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows, by = queries.mixed_sources(spark, folder).collect(), defaultdict(list)
    assert len(rows) == len(texts)
    for r in rows:
        assert r["size"] == len(WORD.findall(texts[r.doc_id] or "")) and r.taken <= 2 * r["size"]
        by[source[r.doc_id]].append(r)
    sizes = {k: sum(r["size"] for r in v) for k, v in by.items()}
    names = sorted(sizes, key=lambda k: (k is None, k or ""))
    weight, full = {k: (3, 1, 2)[i % 3] for i, k in enumerate(names)}, set()
    while True:  # share what is left by weight until no source is above its limit
        left = 1.5 * sum(sizes.values()) - sum(2 * sizes[k] for k in full)
        level = left / max(sum(weight[k] for k in names if k not in full), 1e-9)
        over = {k for k in names if k not in full and level * weight[k] > 2 * sizes[k] + 1e-6}
        if not over:
            break
        full |= over
    for k, v in by.items():
        target = 2 * sizes[k] if k in full else level * weight[k]
        assert math.isclose(v[0].target, target, abs_tol=1e-3) and v[0].source_size == sizes[k]
        assert abs(sum(r.taken for r in v) - target) <= max(r["size"] for r in v) / 2 + 1


def test_rule_measures(spark, given):
    folder, texts = given
    for i, r in by_id(queries.rule_verdicts(spark, folder)).items():
        words = WORD.findall(texts[i] or "")
        windows = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
        times = Counter(windows)
        inside = {k + j for k, w in enumerate(windows) if times[w] > 1 for j in range(8)}
        lines = [x for x in (texts[i] or "").split("\n") if WORD.search(x)]
        symbols = sum(c in "#*$%&|<>" for c in texts[i] or "")
        expected = (len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(inside))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected
        assert r.base_failed == (len(words) < 20 or 100 * len(inside) > 30 * len(words))
        assert not (r.kept and r.base_failed)


def test_binomial_tail_is_exact(spark):
    cases = [(0, 300, 0.01), (2, 900, 0.01), (0, 5, 0.2), (7, 1000, 0.01), (70, 10000, 0.01), (12, 900, 0.01)]
    for k, n, p in cases:
        exact = sum(math.comb(n, i) * p**i * (1 - p) ** (n - i) for i in range(k + 1)) if k <= n * p else 1
        got = spark.createDataFrame([(k, n)], "k long, n long").select(quality_rules.binomial_tail("k", "n", p)).first()[0]
        assert math.isclose(got, exact, rel_tol=1e-9)


def test_cutoffs_spare_good_documents(spark):
    """Poor documents full of symbols are rejected once enough good ones prove it safe, and never with few labels."""
    def rows(n):
        words = [f"word{i}" for i in range(30)]
        return [(i, " ".join(w + "#" * (i % 10 == 0) for w in words), 0 if i % 10 == 0 else 1) for i in range(n)]

    for n, rejected in ((2000, 200), (100, 0)):
        docs = spark.createDataFrame(rows(n), "doc_id long, text string, quality int")
        measured = checkpointed(quality_rules.text_measures(docs.drop("quality")))
        out = quality_rules.reject_poor(measured, docs.select("doc_id", "quality"))
        assert out.where("NOT kept").count() == rejected == out.where("NOT kept AND doc_id % 10 = 0").count()


def test_shards(spark, given):
    folder, texts = given
    rows, slots = queries.shard_places(spark, folder).collect(), defaultdict(list)
    for r in rows:
        data = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(data) + 8, zlib.crc32(data)) and r.grown_shard in (r.shard, 24)
        slots[r.shard].append(r.slot)
    assert len(rows) == len(texts) and all(sorted(v) == list(range(len(v))) for v in slots.values())


def test_shards_follow_weights_and_number_repeated_rows(spark):
    keys = spark.range(20000).select(sharding.rendezvous_shard("id", [1.0, 3.0]).alias("shard"))
    assert abs(keys.where("shard = 1").count() / 20000 - 0.75) < 0.02
    same = spark.createDataFrame([(1, 0, 9)] * 50 + [(None, 0, 9)] * 3, "doc_id long, shard int, slot int")
    assert sorted(r.slot for r in sharding.number_within(same, "shard").collect()) == list(range(53))


def test_fingerprints(spark, given):
    folder, texts = given
    found, ids = by_id(queries.text_fingerprints(spark, folder)), sorted(texts, reverse=True)
    errors = []
    for k, i in enumerate(ids):
        text, other = texts[i] or "", texts[ids[(k + 1) % len(ids)]] or ""
        half = len(text) // 2
        edited = text[: len(text) - half] + other[:half]
        assert (found[i].n_chars, found[i].edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        a, b = shingles(text), shingles(edited)
        if len(a | b) > 400:
            errors.append(abs(found[i].near_edited - len(a & b) / len(a | b)))
    assert np.mean(errors) < 0.06


def test_fingerprints_of_short_texts(spark):
    rows = [(" ".join(f"{i}w{k}" for k in range(24)), " ".join(f"{i}w{k}" for k in range(6, 30))) for i in range(400)]
    df = spark.createDataFrame(rows, "a string, b string")
    for c in "ab":
        df = fingerprints.with_fingerprint(df, c, f"p{c}")
    errors = [abs(r[0] - 14 / 26) for r in df.select(fingerprints.resemblance("pa", "pb")).collect()]
    assert np.mean(errors) < 0.1 and np.mean([e > 0.2 for e in errors]) < 0.1


def test_words_work_out_their_text_once(spark):
    texts = [*ODD_TEXTS, "\n a  b\r\n", "\u00a0A\u2003b c\u00a0"]
    df = spark.createDataFrame([(t,) for t in texts], "text string").select("text", words(F.lower("text")).alias("found"))
    assert df._jdf.queryExecution().optimizedPlan().toString().count("lower(") == 1
    assert [r.found for r in df.collect()] == [None if t is None else WORD.findall(t.lower()) for t in texts]


def test_resemblance_unites_hashes_once(spark):
    rows = [([], []), ([], [1]), ([1, 1, 2], [2]), (None, [1]), ([], None), (None, None)]
    df = spark.createDataFrame(rows, "a array<bigint>, b array<bigint>").select(fingerprints.resemblance("a", "b").alias("share"))
    assert df._jdf.queryExecution().optimizedPlan().toString().count("array_union(") == 1
    assert [r[0] for r in df.collect()] == [1, 0, 0.5, None, None, None]


def test_fingerprints_merge_and_contain(spark):
    words = [f"w{i}" for i in range(3000)]
    row = (" ".join(words), " ".join(words[:600]), " ".join(words[600:]), "")
    df = spark.createDataFrame([row], "a string, b string, c string, d string")
    for c in "abcd":
        df = fingerprints.with_fingerprint(df, c, f"p{c}")
    got = df.select(
        fingerprints.containment("pb", "pa"), fingerprints.containment("pa", "pb"), fingerprints.resemblance("pd", "pd"),
        F.size(F.array_except(fingerprints.merged("pb", "pc"), "pa")), F.size("pd"),
    ).first()
    assert got[0] == 1 and abs(got[1] - 0.2) < 0.06 and got[2] == 1 and got[3] == 0 and got[4] == 0


def test_next_document_wraps_around(spark, odd):
    rows = [(i * 700, f"t{i}") for i in range(9)] + [(None, "last")]
    out = fingerprints.with_next(spark.createDataFrame(rows, "doc_id long, text string"), ["text"])
    assert {r.text: r.next_text for r in out.collect()} == {"last": "t8", "t0": "last", **{f"t{i}": f"t{i - 1}" for i in range(1, 9)}}
    assert fingerprints.with_next(odd.select("doc_id", "text"), ["text"]).count() == odd.count()


@pytest.mark.parametrize(
    "ids",
    [
        [-(2**63), 2**63 - 1, 0, *range(5, 300)],
        [10**15, *range(400)],
        [7] * 300 + [None] * 200 + list(range(100)),
    ],
)
def test_next_document_for_any_ids(spark, monkeypatch, ids):
    monkeypatch.setattr(fingerprints, "ORDER_GROUP", 20)
    docs = spark.createDataFrame([(i, f"t{k}") for k, i in enumerate(ids)], "doc_id long, text string")
    rows = {r.text: r for r in fingerprints.with_next(docs, ["text"]).collect()}
    assert len(rows) == len(ids)
    order, at = [], "t0"
    for _ in ids:
        order.append(rows[at].doc_id)
        at = rows[at].next_text
    first = next(i for i in range(len(ids)) if order[i - 1] is None and order[i] is not None) if None in ids else order.index(max(ids))
    order = order[first:] + order[:first]
    assert at == "t0" and order == sorted(ids, key=lambda i: (i is None, -(i or 0)))
    tied = docs.withColumn("_tie", F.xxhash64("text"))
    sizes = [r["count"] for r in tied.groupBy(fingerprints._order_group(tied, "doc_id")).count().collect()]
    assert max(sizes) < 0.3 * len(ids)


def test_license_phrases(spark, given):
    folder, texts = given
    phrases = [(p.split(), label) for p, label in licenses.PHRASES.items()]
    for i, r in by_id(queries.license_labels(spark, folder)).items():
        words = [w.decode() for w in licenses.text_words(texts[i] or "")]
        places = [(k, label) for p, label in phrases for k in range(len(words)) if words[k : k + len(p)] == p]
        starts = [k for k, _ in places] or [None]
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (len(words), len(places), min(starts), max(starts))
        assert r.base_labels == ",".join(sorted({label for _, label in places}))
        assert set(r.base_labels.split(",")) - {""} <= set(r.labels.split(",")) and 0 <= r.score <= 1


def test_changed_notice_is_found(spark):
    words = licenses.NOTICES["bsd"].split()
    changed = "Preface here. " + " ".join(words[:9]) + " (as shown) " + " ".join(words[10:])
    found = licenses.scan_licenses(spark.createDataFrame([(changed,), ("of the license",)], "text string")).collect()
    span = next(s for s in found[0].spans if s.label == "bsd")
    assert span.first_word == 2 and span.covered > 0.9 and found[1].spans == []


def test_neighbouring_licenses_are_told_apart(spark):
    work, gnu = "This work is licensed under a Creative Commons Attribution", "Licensed under the GNU"
    library = licenses.NOTICES["gpl"].replace("program", "library").replace("gnu general", "GNU Lesser General")
    texts = {
        f"{work} 4.0 International License.": {"cc-by"},
        f"{work}-ShareAlike 4.0 International License.": {"cc-by-sa"},
        f"{work}-NonCommercial 4.0 International License.": {"cc-by-nc"},
        f"{work}-NonCommercial-ShareAlike 4.0 International License.": {"cc-by-nc-sa"},
        f"{gnu} General Public License version 2": {"gpl-2"},
        f"{gnu} General Public License version 3": {"gpl-3"},
        f"{gnu} Lesser General Public License version 3": set(),
        library: {"lgpl"},
    }
    found = licenses.scan_licenses(spark.createDataFrame([(x,) for x in texts], "text string")).collect()
    assert {r.text: {s.label for s in r.spans if s.named} for r in found} == texts


def test_every_copy_of_a_notice_is_found(spark):
    """Whole copies, a copy cut short before the next one, and copies with a changed word, near and far from each other."""
    for label in licenses.NOTICES:
        words = licenses.NOTICES[label].split()
        changed = [*words[:-2], "changed", *words[-1:]]
        copies = [words, words, words[: len(words) * 9 // 10] if label in ("mit", "bsd", "isc") else words, changed if len(words) > 20 else words, words]
        text, starts = [], []
        for copy, between in zip(copies, (0, 3, 60, 5, 12)):
            text += ["other"] * between
            starts.append(len(text))
            text += copy
        spans = licenses.scan_licenses(spark.createDataFrame([(" ".join(text),)], "text string")).first().spans
        assert [s.first_word for s in spans if s.label == label and s.named] == starts, label


def test_automaton_accepts_just_the_runs_of_its_templates():
    random.seed(3)
    templates = [[random.choice([b"a", b"b", b"c"]) for _ in range(n)] for n in (9, 7, 12, 3)]
    automaton = licenses.TemplateAutomaton(templates, 4)
    runs = {tuple(t[i:j]) for t in templates for i in range(len(t)) for j in range(i + 1, len(t) + 1)}
    for _ in range(200):
        text = [random.choice([b"a", b"b", b"c", b"d"]) for _ in range(40)]
        places, longest = automaton.matches(text)
        assert sorted(places) == sorted((t, i) for t, p in enumerate(templates) for i in range(40) if text[i : i + len(p)] == p)
        for end, length, _ in longest:
            assert tuple(text[end + 1 - length : end + 1]) in runs
            assert end + 1 == 40 or tuple(text[end + 1 - length : end + 2]) not in runs


def test_classifier_on_held_out_documents(spark, tables):
    folder = tables("sf0.01")
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    rows = queries.quality_scores(spark, folder).collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) for r in rows)
    marks = [r.predicted == labels[r.doc_id] for r in rows if r.held_out and labels.get(r.doc_id) is not None]
    assert np.mean(marks) > 0.95


def piece_ids(coder, texts, key=1):
    ids, counts = coder.encode(texts, [key] * len(texts))
    return [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])]


def test_pieces_equal_the_library_without_dropout(spark, tables):
    from sentencepiece import SentencePieceProcessor

    model = queries.tokenizer_path(queries.PIECE_MODEL)
    texts = [r.text for r in spark.read.parquet(f"{tables('sf0.001')}/documents.parquet").collect()] + ["a  b", " x", "日本語 ok", "   "]
    coder = pieces.PieceCoder(model, 0.0)
    assert piece_ids(coder, texts) == SentencePieceProcessor(model_file=model).encode(texts)


def test_pieces_vary_and_decode(spark, given, odd, empty):
    folder, texts = given
    rows = queries.varied_pieces(spark, folder).collect()
    assert len(rows) == len(texts) and all(r.lossless for r in rows)
    model = queries.tokenizer_path(queries.PIECE_MODEL)
    first, second = (by_id(pieces.with_pieces(odd, model, dropout=0.3, seed=s, keep=["doc_id"])) for s in (0, 1))
    assert first != second and all(r.lossless for r in first.values()) and first[0].ids == []
    back = pieces.decoded(pieces.with_pieces(odd, model, keep=["doc_id", "text"]), model)
    assert sorted((r.text for r in back.collect())) == sorted(t or "" for _, t, *_ in odd_rows())
    assert pieces.with_pieces(empty, model).count() == 0


def test_each_text_and_place_has_its_own_pieces(spark):
    model, word = queries.tokenizer_path(queries.PIECE_MODEL), " internationalisation"
    coder = pieces.PieceCoder(model, 0.1)
    ids = piece_ids(coder, [word * 200])[0]
    assert len(set("|".join(coder.surface[i].decode() for i in ids).split("| "))) > 10
    docs = spark.createDataFrame([(i, f"{i}{word * 200}") for i in range(40)], "doc_id long, text string")
    rows = [r for s in range(3) for r in pieces.with_pieces(docs, model, seed=s).collect()]
    assert all(r.lossless for r in rows) and len({tuple(r.ids[-300:]) for r in rows}) == 120


def test_long_and_short_parts_merge_alike(monkeypatch):
    model, text, found = queries.tokenizer_path(queries.PIECE_MODEL), "unbelievable internationalisation, 日本語 " * 50, []
    for limit in (0, 1000):
        monkeypatch.setattr(pieces, "SHORT_PART", limit)
        found.append(piece_ids(pieces.PieceCoder(model, 0.2), [text], 7))
    assert found[0] == found[1]


def test_copies_of_a_document_have_different_pieces(spark):
    row = (1, "several different segmentations of the very same document " * 20, "en", "s1")
    docs = spark.createDataFrame([row] * 3, "doc_id long, text string, lang string, source string")
    first, again = (sorted(r.ids for r in corpus_pipeline.encode_pieces(spark, docs, "").collect()) for _ in range(2))
    assert first == again and len({tuple(x) for x in first}) == 3


def test_token_files_round_trip(spark, given, odd, empty):
    from tokenizers import Tokenizer

    folder, texts = given
    found, model, start = by_id(queries.stored_tokens(spark, folder)), Tokenizer.from_file(queries.tokenizer_path(queries.WORD_MODEL)), 0
    for i in sorted(texts):
        ids = [*model.encode(texts[i] or "", add_special_tokens=False).ids, 2]
        assert (found[i].start, found[i].n_tokens, found[i].ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    for docs in (odd, empty):
        target = queries.scratch_dir(spark, "token-test")
        files = token_files.write_token_files(docs, target, queries.tokenizer_path(queries.WORD_MODEL), 2)
        back = token_files.read_token_files(spark, target, files).collect()
        assert len(back) == docs.count() and sum(r.n_tokens for r in back) == sum(len(r.ids) for r in back)


def test_words_share_texts_and_get_the_ids_of_whole_texts():
    """Characters put together at random for the test, with signs that tokenizers treat apart."""
    from tokenizers import Tokenizer

    class Counting:
        """The tokenizer, with the number of texts that it was given."""

        texts, model = 0, Tokenizer.from_file(queries.tokenizer_path(queries.WORD_MODEL))

        def encode(self, text, **options):
            self.texts += 1
            return self.model.encode(text, **options)

        def encode_batch_fast(self, texts, **options):
            self.texts += len(texts)
            return self.model.encode_batch_fast(texts, **options)

    rng, model = random.Random(1), Counting()
    signs = [*"aAbZéÉİſKΣςß123٠0.,,'s!<|>&한😀\t\n\x0b\x1c\x00\u0085\u00a0\u0301\u0338\u0958 ", "  ", "<|endoftext|>", "<|ENDOFTEXT|>", "'LL", "0.", "ª."]
    texts = [None, "", *("".join(rng.choices(signs, k=rng.randrange(30))) for _ in range(3000))]
    lengths, ids = token_files.word_encoder(queries.tokenizer_path(queries.WORD_MODEL))(pa.array(texts))
    expected = [model.model.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert lengths.tolist() == [len(x) for x in expected] and ids.tolist() == [i for x in expected for i in x]

    words = [f"word{'abcdefghij'[i % 10]}{'x' * (i // 10)}" for i in range(640)]
    found = dict(token_files.ids_of_words(model, words))
    assert found == {w: np.array(model.model.encode(w, add_special_tokens=False).ids, "<u4").tobytes() for w in words}
    assert model.texts < len(words) / 10


def test_blocks_hold_ids_of_any_size():
    ids = np.random.default_rng(1).integers(0, 2**32, 70_000, dtype=np.uint64).astype(np.uint32)
    (docs, counts, back), = token_files.decode_blocks(token_files.encode_block([5, None], np.array([1, 69_999]), ids))
    assert docs == [5, None] and counts.tolist() == [1, 69_999] and (back == ids).all()


def test_near_duplicates(spark, given):
    folder, texts = given
    found, expected = by_id(queries.near_duplicates(spark, folder)), near_groups(texts)
    assert {i: (r.n_shingles, r.component_id) for i, r in found.items()} == {i: (len(shingles(t)), expected[i]) for i, t in texts.items()}


def test_near_duplicates_of_large_groups(spark, monkeypatch):
    """A group of near copies that one task can't hold is cut into blocks and still found whole."""
    rng = random.Random(5)
    base, rows = [f"w{i}" for i in range(200)], []
    for i in range(150):
        words = list(base)
        for _ in range(rng.randrange(9)):
            words[rng.randrange(200)] = f"x{rng.randrange(10**6)}"
        rows.append((i, " ".join(words)))
    rows += [(1000 + i, " ".join(f"y{i}-{k}" for k in range(30))) for i in range(20)]
    monkeypatch.setattr(similarity_join, "TASK_SHINGLES", 4000)
    found = by_id(similarity_join.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")))
    assert {i: r.component_id for i, r in found.items()} == near_groups(dict(rows))


def test_one_row_stays_of_each_group_whatever_its_ids(spark):
    a, b, c = (" ".join(f"{x}{i}" for i in range(30)) for x in "abc")
    rows = [(1, a), (1, b), (2, b), (2, b), (None, c), (None, c), (None, c + " more"), (None, a), (3, ""), (4, None), (None, ""), (None, "")]
    kept = similarity_join.one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter((r.doc_id, (r.text or "")[:1]) for r in kept) == Counter([(1, "a"), (1, "b"), (None, "c"), (3, ""), (4, ""), (None, "")])


def test_near_duplicates_in_odd_rows(odd, empty):
    found = similarity_join.near_duplicate_groups(odd).collect()
    assert len(found) == odd.count() and similarity_join.near_duplicate_groups(empty).count() == 0
    assert {r.component_id for r in found if r.doc_id in (8, 9)} == {8}


def test_linked_sets_join_what_brute_force_joins():
    rng = np.random.default_rng(2)
    for _ in range(60):
        pool = np.arange(1, 60, dtype=np.uint64)
        sets = [np.unique(rng.choice(pool[:30] if rng.random() < 0.6 else pool, rng.integers(1, 30))) for _ in range(25)]
        def groups(links):
            root = list(range(len(sets)))
            for a, b in links:
                root = [root[a] if r == root[b] else r for r in root]
            return [root.index(r) for r in root]
        pairs = [(a, b) for a in range(25) for b in range(a) if 100 * len(c := np.intersect1d(sets[a], sets[b])) >= 80 * (len(sets[a]) + len(sets[b]) - len(c))]
        found = similarity_join.linked_sets(sets)
        assert groups(found) == groups(pairs) and {tuple(sorted(x)) for x in found} <= {tuple(sorted(x)) for x in pairs}


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(100, 50), (7, 7)], "a long, b long")
    found = {r.node: r.component for r in components.connected_components(links).collect()}
    assert found == {**{i: 1 for i in range(1, 41)}, 50: 50, 100: 50}


def test_stages_take_odd_and_no_rows(spark, tables, odd, empty):
    for docs in (odd, empty):
        for name, stage in corpus_pipeline.STAGES:
            out = stage(spark, docs, tables("sf0.001"))
            assert (name == "piece_ids" or out.columns == docs.columns) and out.count() <= 2 * docs.count()


def test_sound_documents_stay_and_their_texts_are_not_stored_again(spark, tables):
    rng = random.Random(3)
    rows = [(i // 2 or None, " ".join(f"{rng.getrandbits(64):x}" for _ in range(300 if i % 3 else 5)), i) for i in range(200)]
    rows += [(7, None, 200), (None, None, 201), rows[4], rows[4], rows[3], rows[3]]
    root = Path(checkpoint_root(spark).removeprefix("file:"))
    stored = {x for x in root.rglob("*") if x.is_file()}
    kept = corpus_pipeline.keep_sound_documents(spark, spark.createDataFrame(rows, "doc_id long, text string, n int"), tables("odd"))
    assert Counter(map(tuple, kept.collect())) == Counter(r for r in rows if len((r[1] or "").split()) >= 20)
    assert 5 * sum(x.stat().st_size for x in root.rglob("*") if x.is_file() and x not in stored) < sum(len(r[1] or "") for r in rows)


def test_pipeline(spark, tables):
    out = corpus_pipeline.run(spark, tables("sf0.001"))
    assert {"doc_id", "ids"} <= set(out.columns) and out.count() > 100 and out.where("NOT lossless").count() == 0
