"""Operators on documents against plain computations over small tables that the tests build."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from pomona.llm import exact, language, maxent, mixing, packing, quality, simhash, token_shards
from pomona.llm.components import component_roots
from pomona.llm.tokens import DEFAULT_TOKENIZER, Encoder
from pomona.session import scoped_conf, work_dir
from pomona.sources.tables import read_table

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, lang string, row int, key string, size int, codes int, score int, doc int"


def _sentence(seed: int, words: int, vocabulary: int = 400) -> str:
    random = np.random.default_rng(seed)
    return " ".join(f"w{k}" for k in random.integers(0, vocabulary, words))


#: Made-up texts: copies up to white space, near copies, empty, null, wordless, very long and non-ASCII ones.
TEXTS = [
    None, "", " \t\n", "one", "one ", " one", "a  b\tc", "a b c", "A b c", "é ü ß 漢字 😀", "é ü  ß 漢字 😀",
    *(_sentence(k, 80) for k in range(12)),
    *(_sentence(k, 80) + " tail" for k in range(4)),
    "same line here\n" * 40, "# # # $ % & | < >\n" * 3, _sentence(99, 30_000), _sentence(99, 30_000) + " end",
]


def _rows() -> list[tuple]:
    rows = [(k * 7 % 101, text, "hot" if k % 3 else f"s{k % 4}", "xx", 1, "k", 2, 3, 4, 5) for k, text in enumerate(TEXTS)]
    rows += [rows[12]] * 3  # repeated rows
    rows += [(None, "one", None, None, None, None, None, None, None, None), (500, None, None, None, None, None, None, None, None, None)]
    return rows


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(_rows(), SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def _words(text: str | None) -> list[str]:
    return WORD.findall(text or "")


# Exact copies


def _normal(text: str | None) -> str:
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def _expected_copies() -> Counter:
    groups = defaultdict(list)
    for row in _rows():
        groups[_normal(row[1])].append(row[0])
    keep = {text: min((i for i in ids if i is not None), default=None) for text, ids in groups.items()}
    return Counter(
        (row[0], keep[_normal(row[1])], len(groups[_normal(row[1])]), hashlib.sha256(_normal(row[1]).encode()).hexdigest())
        for row in _rows()
    )


@pytest.mark.parametrize("block_bytes", [2048, exact.BLOCK_BYTES])
def test_exact_copies_match_grouping_by_text(docs, block_bytes):
    found = exact.copy_groups(docs, block_bytes=block_bytes).collect()
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found) == _expected_copies()
    kept = [r for r in found if r.kept]
    assert len(kept) == len({r.text_sha256 for r in found}) == len({r.text_sha256 for r in kept})
    assert all(r.doc_id == r.keep_id for r in kept)


def test_block_keys_that_collide_are_drawn_again(docs):
    weak_at_first = lambda block, seed: F.crc32(block) % 2 if seed == 0 else exact.block_key(block, seed)
    found = exact.copy_groups(docs, block_bytes=8192, key=weak_at_first).collect()
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found) == _expected_copies()


def test_dropping_copies_keeps_one_row_of_each_text_with_all_columns(docs, nothing):
    kept = exact.drop_copies(docs)
    assert kept.columns == docs.columns
    assert Counter(_normal(r.text) for r in kept.collect()) == Counter({_normal(t) for t in TEXTS})
    assert exact.drop_copies(nothing).count() == 0


# Near copies


def _fingerprint(text: str | None) -> int:
    words = _words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[k : k + 4]) for k in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << bit for bit in range(64) if sum(h >> bit & 1 for h in hashes) * 2 > len(hashes))


def _components(prints: list[int], max_bits: int) -> list[int]:
    least = list(range(len(prints)))
    find = lambda k: k if least[k] == k else find(least[k])
    for a, b in combinations(range(len(prints)), 2):
        if (prints[a] ^ prints[b]).bit_count() <= max_bits:
            a, b = sorted((find(a), find(b)))
            least[b] = a
    return [find(k) for k in range(len(prints))]


def test_near_copies_match_all_pairs_of_fingerprints(docs, nothing):
    rows = _rows()
    prints = [_fingerprint(row[1]) for row in rows]
    roots = _components(prints, 4)
    first = {root: min(row[0] for row, own in zip(rows, roots) if own == root and row[0] is not None) for root in set(roots)}
    expected = Counter((row[0], f"{p:016x}", first[root]) for row, p, root in zip(rows, prints, roots))
    assert Counter(map(tuple, simhash.near_copy_groups(docs).collect())) == expected
    kept = simhash.drop_near_copies(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(roots))
    assert simhash.drop_near_copies(nothing).count() == simhash.near_copy_groups(nothing).count() == 0


@pytest.mark.parametrize("part_rows", [20_000, 50])
def test_fingerprint_links_find_every_chain(spark, monkeypatch, part_rows):
    monkeypatch.setattr(simhash, "PART_ROWS", part_rows)
    random = np.random.default_rng(1)
    prints = {int(x) for x in random.integers(0, 1 << 63, 300)}
    for seed in list(prints)[:60]:  # chains of near fingerprints, and ones just out of reach
        for bits in (3, 4, 5):
            seed ^= sum(1 << int(b) for b in random.choice(64, bits, replace=False))
            prints.add(seed)
    prints = sorted(prints)
    signed = [(p - (1 << 64) if p >> 63 else p,) for p in prints]
    roots = component_roots(simhash.fingerprint_links(spark.createDataFrame(signed, "fingerprint long"))).collect()
    root = {r.node % (1 << 64): r.root % (1 << 64) for r in roots}
    groups = lambda names: sorted(Counter(names).values())
    expected = _components(prints, 4)
    assert groups(root.get(p, p) for p in prints) == groups(expected)
    assert len({(root.get(p, p), k) for p, k in zip(prints, expected)}) == len(set(expected))


# Quality rules


def _repeat_words(words: list[str]) -> int:
    windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
    often = Counter(windows)
    return len({k + i for k, window in enumerate(windows) if often[window] > 1 for i in range(5)})


def test_quality_counts_match_a_plain_count(docs, nothing):
    expected = Counter()
    for row in _rows():
        text, words = row[1] or "", _words(row[1])
        lines = [line for line in text.split("\n") if _words(line)]
        repeats = _repeat_words(words)
        failed = len(words) < 10 or 100 * repeats > 20 * len(words)
        symbols = sum(text.count(c) for c in "#*$%&|<>")
        expected[row[0], len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), repeats, failed] += 1
    found = quality.quality_report(docs).collect()
    assert Counter(tuple(r)[:7] for r in found) == expected
    assert not any(r.kept and r.base_failed for r in found)
    assert quality.keep_good(docs).columns == docs.columns
    assert quality.keep_good(nothing).count() == quality.quality_report(nothing).count() == 0


def test_hosts_that_mostly_fail_lose_their_good_documents_too(spark):
    good = lambda k: _sentence(k, 60)
    rows = [(k, good(k) if k % 10 == 0 else "bad", "spam") for k in range(100)]
    rows += [(k, "bad" if k % 10 == 0 else good(k), f"fine{k % 3}") for k in range(100, 400)]
    rows += [(400, good(400), "new"), (401, good(401), None)]
    kept = {r.doc_id for r in quality.keep_good(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert kept == {k for k in range(100, 400) if k % 10} | {400, 401}


# Mixing


def test_mixture_meets_its_targets_and_reruns_agree(spark, nothing):
    rows = [(k, _sentence(k, 20 + k % 50), "hot" if k % 3 == 0 else f"s{k % 7}" if k % 5 else None) for k in range(900)]
    rows += [(k, None, "silent") for k in range(900, 905)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mixing.mixture_report(docs).collect()
    assert sorted(r.doc_id for r in found) == list(range(905))
    again = {r.doc_id: r.taken for r in mixing.mixture_report(docs.repartition(5)).collect()}
    assert again == {r.doc_id: r.taken for r in found}
    source = {row[0]: row[2] for row in rows}
    sizes, taken, targets = Counter(), Counter(), {}
    for r in found:
        assert r.size == len(_words(rows[r.doc_id][1])) and r.taken <= 2 * r.size
        sizes[source[r.doc_id]] += r.size
        taken[source[r.doc_id]] += r.taken
        targets[source[r.doc_id]] = r.target
    names = sorted((name for name in sizes if name is not None)) + [None]
    weights = {name: (5, 2, 1)[k % 3] for k, name in enumerate(names)}
    # Share out by weight until no source is above twice its size.
    left, open_names, expected = 1.5 * sum(sizes.values()), set(names), {}
    while True:
        share = {n: left * weights[n] / sum(weights[m] for m in open_names) for n in open_names}
        over = {n for n in open_names if share[n] > 2 * sizes[n]}
        if not over:
            expected |= share
            break
        expected |= {n: 2 * sizes[n] for n in over}
        left -= sum(2 * sizes[n] for n in over)
        open_names -= over
    for name in names:
        assert targets[name] == pytest.approx(expected[name])
        assert abs(taken[name] - targets[name]) <= 1
    mixed = mixing.mixed(docs)
    assert mixed.columns == docs.columns
    words = Counter()
    for r in mixed.collect():
        words[r.doc_id] += len(_words(r.text))
        assert rows[r.doc_id][1].startswith(r.text)
    assert words == Counter({r.doc_id: r.taken for r in found if r.taken})
    assert mixing.mixed(nothing).count() == mixing.mixture_report(nothing).count() == 0


def test_the_report_moves_no_texts(spark, docs):
    path = work_dir(spark, "test-documents")
    docs.write.parquet(path)
    report = mixing.mixture_report(spark.read.parquet(path))
    plan = report._jdf.queryExecution().explainString(spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    moves = [part for part in plan.split("\n\n") if "Exchange" in part.split("\n")[0]]
    assert moves and not any("text#" in part for part in moves)


def test_early_sources_come_early(spark):
    rows = [(k, _sentence(k, 50), f"s{k % 3}") for k in range(900)]
    order = [r.source for r in mixing.mixed(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()]
    first, last = Counter(order[: len(order) // 4]), Counter(order[-len(order) // 4 :])
    assert first["s0"] > last["s0"] and first["s2"] < last["s2"]


def test_the_pipeline_packs_each_source_in_training_order(spark):
    rows = [(k, _sentence(k, 30 + k % 90, 5000), f"s{k % 3}", "xx") for k in range(600)]
    folder = work_dir(spark, "test-documents")
    spark.createDataFrame(rows, "doc_id long, text string, source string, lang string").write.parquet(f"{folder}/documents.parquet")
    several_files = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.files.openCostInBytes": "0", "spark.sql.files.maxPartitionBytes": "20000",
    }
    with scoped_conf(spark, **several_files):
        found = corpus_pipeline.run(spark, folder).select("doc_id", "start", "length", "sequence_id", "offset").collect()
        docs = read_table(spark, folder, "documents")
        for _, stage in corpus_pipeline.STAGES[:3]:
            docs = stage(spark, docs, folder)
        plan = mixing.mixed(docs).select("doc_id").collect()
    # The third source's weight rises from nothing, which packing keeps.
    tokens, last = Counter(), max(r.sequence_id for r in found)
    for r in found:
        if r.doc_id % 3 == 2:
            tokens[r.sequence_id * 10 // (last + 1)] += r.length
    assert 3 * tokens[0] < tokens[9]
    for source in range(3):
        starts = sorted((r.sequence_id, r.offset, r.doc_id) for r in found if r.start == 0 and r.doc_id % 3 == source)
        assert len(starts) > 100 and [doc for *_, doc in starts] == [r.doc_id for r in plan if r.doc_id % 3 == source]


# Tokens


def _tokenizer():
    import os

    from tokenizers import Tokenizer

    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def _crc(ids) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_packing_places_every_id_once_in_full_sequences(docs, nothing):
    encode = lambda text: [*_tokenizer().encode(text or "", add_special_tokens=False).ids, 1]
    expected = Counter((row[0], tuple(encode(row[1]))) for row in _rows())
    found = packing.packed(docs, window=64).collect()
    by_sequence, by_doc = defaultdict(list), defaultdict(list)
    for r in found:
        assert r.ids_crc32 == _crc(r.ids) and len(r.ids) == r.length > 0
        by_sequence[r.sequence_id].append((r.offset, r.length))
        by_doc[r.doc_id].append(r)
    sizes = []
    for number in range(len(by_sequence)):
        at = 0
        for offset, length in sorted(by_sequence[number]):
            assert offset == at
            at += length
        sizes.append(at)
    assert all(size == 64 for size in sizes[:-1]) and 0 < sizes[-1] <= 64
    ids_of = {row_id: ids for row_id, ids in expected}
    for row_id, pieces in by_doc.items():
        copies = expected[row_id, ids_of[row_id]]
        covered = Counter()
        for p in pieces:
            assert tuple(p.ids) == ids_of[row_id][p.start : p.start + p.length] and p.doc_tokens == len(ids_of[row_id])
            covered.update(range(p.start, p.start + p.length))
        assert covered == Counter({k: copies for k in range(len(ids_of[row_id]))})
    assert packing.packed(nothing).count() == 0


def test_every_window_has_the_mixture_of_the_whole():
    shares = packing.Allocation([7000, 2000, 1003], 100)
    served = np.diff(shares.served(np.arange(shares.windows + 1)), axis=0)
    assert served.sum() == 10_003 and (served.sum(axis=1)[:-1] == 100).all() and (served >= 0).all()
    assert (abs(served[:-1] - np.array([70, 20, 10])) <= 1).all()


def test_token_shards_round_trip_through_their_index(spark, docs, nothing):
    path = work_dir(spark, "test-shards")
    token_shards.write_token_shards(docs, path, shard_tokens=500)
    encode = lambda text: [*_tokenizer().encode(text or "", add_special_tokens=False).ids, 0]
    expected = Counter((row[0], len(encode(row[1])), _crc(encode(row[1]))) for row in _rows())
    found = token_shards.read_token_shards(spark, path).collect()
    assert Counter((r.key, r.n_tokens, r.ids_crc32) for r in found) == expected
    at = 0
    for r in sorted(found, key=lambda r: r.start):
        assert r.start == at
        at += r.n_tokens
    keys = [r.key for r in sorted(found, key=lambda r: r.start)]
    assert keys == sorted(keys, key=lambda k: (k is not None, k or 0))
    fetched = token_shards.fetch_documents(spark, path, [7, 500, 12345]).collect()
    assert {(r.key, tuple(r.ids)) for r in fetched} == {(7, tuple(encode(TEXTS[1]))), (500, (0,))}
    token_shards.write_token_shards(nothing, empty := work_dir(spark, "test-shards"))
    assert token_shards.read_token_shards(spark, empty).count() == 0


def test_the_index_is_minimal_and_perfect():
    keys = np.random.default_rng(0).choice(1 << 40, 5000, replace=False)
    seeds, slots = token_shards.build_index(keys)
    assert sorted(slots) == list(range(5000))
    entries, prints = np.empty(5000, np.int32), np.empty(5000, np.int64)
    entries[slots] = np.arange(5000)
    prints[slots] = token_shards._mix(token_shards._hashes(keys)).view(np.int64)
    assert (token_shards.find_entries(keys, seeds, entries, prints) == np.arange(5000)).all()
    assert (token_shards.find_entries(np.arange(1 << 41, (1 << 41) + 999), seeds, entries, prints) == -1).all()


# Models


#: Letters that the made-up languages of the next test use most.
ALPHABETS = {"aa": "aeioust", "bb": "kyzwjop", "cc": "äöüßnrd", "dd": "бвгдежз"}


def _made_up_text(lang: str, seed: int) -> str:
    random = np.random.default_rng(seed)
    letters = list(ALPHABETS[lang] + "lm")
    return " ".join("".join(random.choice(letters, random.integers(2, 8))) for _ in range(20))


def test_languages_are_told_apart_on_held_out_texts(spark):
    rows = [(k, _made_up_text(lang, k), lang) for k, lang in enumerate(list(ALPHABETS) * 60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit_languages(docs.where("doc_id < 160"))
    found = language.identify(docs.where("doc_id >= 160"), model, F.col("text")).collect()
    assert len(found) == 80 and sum(r.lang == r.lang_pred for r in found) >= 78
    odd = spark.createDataFrame([(None, 1), ("", 2), ("123 ?!", 3), ("a", 4), ("ab " * 900_000, 5)], "text string, score int")
    found = language.identify(odd, model, F.col("text")).collect()
    assert [r.lang_pred for r in found][:3] == ["und"] * 3
    assert all(r.lang_pred in ALPHABETS and 0 <= r.score <= 1 for r in found[3:])
    assert language.fit_languages(docs.limit(0)) is None
    assert {r.lang_pred for r in language.identify(odd, None, F.col("text")).collect()} == {"und"}


def test_language_model_scores(spark, docs, nothing):
    random = np.random.default_rng(3)
    follows = random.permutation(50)  # each word of these made-up texts mostly has one successor

    def chain(k: int) -> str:
        words = [int(random.integers(50))]
        for _ in range(80):
            words.append(int(follows[words[-1]]) if random.random() < 0.9 else int(random.integers(50)))
        return " ".join(f"V{w}x{w % 7}" for w in words)

    rows = [(k, chain(k), k % 5 == 0) for k in range(400)] + [(400, None, True), (401, "never seen", True)]
    texts = maxent.encoded(spark.createDataFrame(rows, "doc_id long, text string, score boolean"))
    model, counts = maxent.train(texts.where("not doc.score"))
    found = {r.doc_id: r for r in maxent.score(texts, model, counts).collect()}
    tokens = lambda text: [w.lower() for w in _words(text)] + ["\n"]
    seen = Counter(w for _, text, held in rows if not held for w in tokens(text))
    total = sum(seen.values())
    assert model.tokens == total
    for k, text, _ in rows:
        own = tokens(text)
        base = sum(np.log10((seen[w] + 1) / (total + len(seen) + 1)) for w in own)
        assert found[k].n_tokens == len(own) and found[k].n_known == sum(w in seen for w in own)
        assert found[k].base_score == pytest.approx(base)
    held = [found[k] for k in range(0, 400, 5)]
    assert sum(r.score for r in held) > sum(r.base_score for r in held) + 0.05 * sum(r.n_tokens for r in held)
    texts = maxent.encoded(docs)
    assert maxent.score(texts, *maxent.train(texts)).count() == len(_rows())
    texts = maxent.encoded(nothing)
    assert maxent.score(texts, *maxent.train(texts)).count() == 0


def test_words_encode_as_in_the_whole_text():
    from tokenizers import Tokenizer

    with open(os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER), encoding="utf-8") as file:
        model = file.read()
    whole = Tokenizer.from_str(model)
    whole.encode_special_tokens = True
    random = np.random.default_rng(5)
    # Made-up texts that put all kinds of characters next to each other.
    parts = ["a", "the", "\u00e9", "\u4e00", "1", "\u00bd", "'s", "'", " ", "  ", "\n", "\t", "\u00a0", "\x1c", "\x00", ".", "!)", "\u0301", "\u0120", "<|endoftext|>"]
    texts = ["".join(random.choice(parts, random.integers(0, 14))) for _ in range(20_000)]
    found = Encoder(model).encode(texts)
    assert [x.tolist() for x in found] == [x.ids for x in whole.encode_batch(texts, add_special_tokens=False)]


def test_words_are_looked_up_once_however_often_they_occur():
    class Counted(dict):
        lookups = 0

        def __getitem__(self, word):
            self.lookups += 1
            return super().__getitem__(word)

        def get(self, word, default=None):
            self.lookups += 1
            return super().get(word, default)

    with open(os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER), encoding="utf-8") as file:
        encoder = Encoder(file.read())
    encoder._known = Counted()
    first, second = encoder.encode(["red and green" + " and red" * 500, "and green" + " and red" * 500])
    assert len(first) > 1000 and len(second) > 1000
    assert encoder._known.lookups < 50
