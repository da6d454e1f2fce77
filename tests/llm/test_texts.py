"""Operators on texts against brute-force versions, on small made-up rows with odd ones among them."""

import hashlib
import os
import random
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyledger.llm import context_mixing, license_scan, mixture, packing, repetition, simhash, token_counts, token_files, winnowing
from skyledger.llm.token_ids import ByteLevelEncoder, WordEncoder, WordEndEncoder, token_encoder

SCHEMA = "doc_id bigint, text string, source string, size string, bucket int, rank int"
WORDS = "river stone wind cloud snow light morning valley bridge garden".split()


def tokenizer(name):
    return str(Path(os.environ["TOKENIZER_DIR"]) / name)


def prose(seed, n):
    rnd = random.Random(seed)
    return " ".join(rnd.choice(WORDS) + rnd.choice(["", "s", "ed", "er"]) + rnd.choice(["", "", ",", "."]) for _ in range(n))


def odd_texts():
    texts = [None, "", " \t\n", "one", "Two words", "é ü 中文 \U0001f600", "a  b\n\n c\x1fd", "x" * 5000, "same same " * 40]
    texts += [prose(i, 60) for i in range(12)] + [prose(3, 60), prose(99, 9000)]
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts, repeated rows, a null id and source, and columns named like inner ones."""
    rows = [(i, t, ["a", "b", None][i % 3], "big", 1, 2) for i, t in enumerate(odd_texts())]
    return spark.createDataFrame([*rows, rows[9], rows[9], (None, "no id at all", "a", None, None, None)], SCHEMA).cache()


def by_id(df, *columns):
    return sorted(tuple(r) for r in df.select("doc_id", *columns).where("doc_id is not null").collect())


def texts_by_id(docs):
    return sorted((r.doc_id, r.text or "") for r in docs.collect() if r.doc_id is not None)


@pytest.mark.parametrize(
    ("encoder", "name"),
    [
        (ByteLevelEncoder, "byte_bpe_50k.json"),
        (WordEncoder, "byte_bpe_50k.json"),
        (WordEncoder, "word_bpe_49k.json"),
        (WordEndEncoder, "word_bpe_49k.json"),
    ],
)
def test_encoders_give_the_librarys_ids(encoder, name):
    from tokenizers import Tokenizer

    plain, quick = Tokenizer.from_file(tokenizer(name)), encoder(tokenizer(name))
    rnd = random.Random(5)
    signs = [*"aAbB'sS1!,. \n\t\r<|>é中", "  ", "'ll", "<|endoftext|>", "́", " ", " ", "\x1c", "Word", " word"]
    texts = ["".join(rnd.choices(signs, k=rnd.randint(0, 14))) for _ in range(4000)] + [t or "" for t in odd_texts()]
    for text, ids in zip(texts, quick.encode(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids, repr(text)


def test_byte_level_ids_of_every_kind_of_character():
    from tokenizers import Tokenizer

    path = tokenizer("byte_bpe_50k.json")
    characters = [chr(i) for i in [*range(0x3100), *range(0xF900, 0x11000), *range(0x1D400, 0x1FB00)]]
    texts = [f"a{c}b 1{c}2 .{c},  {c} \n{c}" for c in characters]
    expected = [x.ids for x in Tokenizer.from_file(path).encode_batch_fast(texts, add_special_tokens=False)]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in token_encoder(path).encode(texts)] == expected


def test_files_that_mark_word_ends_are_encoded_without_remembering_words():
    from tokenizers import Tokenizer

    path = tokenizer("word_bpe_49k.json")
    characters = [chr(i) for i in [*range(0x3100), *range(0xF900, 0x11000, 7), *range(0x1D400, 0x1FB00, 7)]]
    texts = [f"a{c}b 1{c}2 .{c},  {c} \n{c}'s'lla" for c in characters]
    expected = [x.ids for x in Tokenizer.from_file(path).encode_batch_fast(texts, add_special_tokens=False)]
    encoder = token_encoder(path)
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(texts)] == expected
    encoder.encode(["Some words of this text are new: qzxv blorptag"])
    assert not any("blorptag" in word for word in encoder._after_space)


def test_each_tokenizer_file_gets_an_encoder_that_reads_it():
    assert isinstance(token_encoder(tokenizer("byte_bpe_50k.json")), ByteLevelEncoder)
    assert isinstance(token_encoder(tokenizer("word_bpe_49k.json")), WordEncoder)


def test_packing_places_every_id_once(docs):
    from tokenizers import Tokenizer

    path = tokenizer("byte_bpe_50k.json")
    pieces = packing.pack_documents(docs, path, with_ids=True, length=64)
    rows = pieces.collect()
    plain = Tokenizer.from_file(path)
    expected = Counter()
    for row in docs.collect():
        ids = np.array([*plain.encode(row.text or "", add_special_tokens=False).ids, 0], "<u4")
        for start in range(0, len(ids), 64):
            part = ids[start : start + 64]
            expected[(row.doc_id, start, len(part), zlib.crc32(part.tobytes()), len(ids))] += 1
    assert Counter((r.doc_id, r.start, r.length, r.ids_crc32, r.doc_tokens) for r in rows) == expected
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length, bytes(r.ids)))
    assert sorted(sequences) == list(range(len(sequences)))
    for parts in sequences.values():
        assert [o for o, _, _ in sorted(parts)] == [sum(n for _, n, _ in sorted(parts)[:i]) for i in range(len(parts))]
    used = sum(r.length for r in rows)
    assert len(sequences) * 64 - used < 64 + 0.05 * used
    for r in packing.packed_sequences(pieces, 64).collect():
        ids = b"".join(p[2] for p in sorted(sequences[r.sequence_id]))
        assert r.n_tokens == len(ids) // 4 <= 64
        full = r.n_tokens if r.n_tokens & (r.n_tokens - 1) == 0 else 64
        assert bytes(r.ids) == ids.ljust(4 * full, b"\0")


def test_token_files_round_trip(spark, docs, tmp_path):
    from tokenizers import Tokenizer

    path = tokenizer("word_bpe_49k.json")
    token_files.write_token_files(docs, f"{tmp_path}/ids", path)
    plain, start = Tokenizer.from_file(path), 0
    stored = token_files.read_token_files(spark, f"{tmp_path}/ids")
    found = sorted((r.start, r.doc_id, r.n_tokens, bytes(r.ids)) for r in stored.collect())
    assert found[0][1] is None and len(found) == docs.count()  # null ids come first
    assert [r[1] for r in found[1:]] == sorted(r[1] for r in found[1:])
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    for at, doc_id, n, ids in found:
        expected = [*plain.encode(texts[doc_id], add_special_tokens=False).ids, 1]
        assert (at, n, np.frombuffer(ids, "<u4").tolist()) == (start, len(expected), expected)
        start += n
    few = token_files.read_token_files(spark, f"{tmp_path}/ids", [4, 11])
    assert sorted(r.doc_id for r in few.collect()) == [4, 11]


def test_long_texts_count_like_whole_ones():
    from sentencepiece import SentencePieceProcessor

    path = tokenizer("piece_bpe_32k.model")
    model, counter = SentencePieceProcessor(model_file=path), token_counts.TokenCounter(path, chunk=60, overlap=3)
    texts = [t or "" for t in odd_texts()] + [" " * 500, "中" * 300, "a b" * 200, "é" * 400]
    assert counter.count(texts) == [len(model.encode(t)) for t in texts]


def test_quality_measures(docs):
    def brute(text):
        words = text.encode().split()
        grams = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        inside = {j for i in range(len(words) - 4) if grams[tuple(words[i : i + 5])] > 1 for j in range(i, i + 5)}
        lines = [line for line in text.split("\n") if line.encode().split()]
        return len(words), sum(len(w.decode()) for w in words), len(lines) - len(set(lines)), len(inside)

    report = docs.select("doc_id", repetition.quality_report("text").alias("r")).select("doc_id", "r.*")
    assert by_id(report, "n_words", "word_chars", "n_dup_lines", "n_repeat_words") == [(i, *brute(t)) for i, t in texts_by_id(docs)]
    kept = {r.doc_id for r in report.where("kept").collect()}
    assert 9 in kept and not kept & {0, 1, 2, 3, 4, 8}


def test_quality_rejects_symbols_capitals_and_repeated_lines():
    good = prose(1, 80).encode()
    assert repetition.measure(good)[-1]
    assert not repetition.measure(b" ".join(w + b"$$$" for w in good.split()))[-1]
    assert not repetition.measure(good.upper())[-1]
    assert not repetition.measure(b"\n".join([good] * 3))[-1]


def simhash_brute(text):
    import xxhash

    words = text.encode().lower().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 4]), 42) for i in range(max(1, len(words) - 3))] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups(docs):
    ids = texts_by_id(docs)
    prints = [simhash_brute(t) for _, t in ids]
    group = [i for i, _ in ids]
    for _ in ids:
        group = [min(group[j] for j in range(len(ids)) if (prints[i] ^ prints[j]).bit_count() <= 4) for i in range(len(ids))]
    found = simhash.near_duplicate_groups(docs.where("doc_id is not null"))
    assert by_id(found, "fingerprint", "component_id") == [(i, f"{p:016x}", g) for (i, _), p, g in zip(ids, prints, group, strict=True)]
    left = simhash.drop_near_duplicates(docs.where("doc_id is not null"))
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == sorted(set(group))


def test_each_group_keeps_one_document_whatever_its_ids(spark):
    texts = [prose(i, 60) for i in range(6)]
    rows = [(None, texts[0]), (None, texts[1]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (8, texts[4]), (None, texts[4]), (9, texts[5]), (9, texts[5])]
    left = simhash.drop_near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string"))
    found = Counter((r.doc_id, r.text) for r in left.collect())
    assert found == Counter([(None, texts[0]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (8, texts[4]), (9, texts[5])])


@pytest.mark.parametrize("n", [3000, 20])
def test_shard_links_find_every_link(n):
    rng = np.random.default_rng(3)
    centres = rng.integers(0, 1 << 63, 40).astype(np.uint64)
    value = centres[rng.integers(0, 40, n)]
    for _ in range(4):
        value = value ^ (np.uint64(1) << rng.integers(0, 64, n).astype(np.uint64))
    shard = rng.integers(0, 3, n)
    near = (np.bitwise_count(value[:, None] ^ value[None, :]) <= 4) & (shard[:, None] == shard[None, :])
    expected = np.arange(n)
    while not np.array_equal(lower := np.where(near, expected[None, :], n).min(1), expected):
        expected = lower
    assert np.array_equal(simhash.shard_links(shard, value, 4), expected)


@pytest.mark.parametrize("blocks_for", [10, 10**6, 10**9])
def test_any_four_bits_leave_a_choice_of_blocks_equal(blocks_for):
    masks = simhash._block_masks(4, blocks_for)
    rnd = random.Random(1)
    for _ in range(500):
        changed = sum(1 << b for b in rnd.sample(range(64), 4))
        assert any(changed & m & ((1 << 64) - 1) == 0 for m in masks)


def test_mixture(spark):
    rows = [(i, "w " * (20 + i % 30), ["a", "b", "c", "d", None][min(4, i % 7)], "", 0, 0) for i in range(2000)]
    rows.append((5000, None, "empty", None, None, None))
    docs = spark.createDataFrame(rows, SCHEMA)
    mixed = mixture.mixed_sizes(docs)
    sums = {r.source_size: (r.target, r.taken) for r in mixed.groupBy("source_size").agg(F.first("target").alias("target"), F.sum("taken").alias("taken")).collect()}
    total = sum(size for size in sums)
    assert sum(t for t, _ in sums.values()) == pytest.approx(total)
    for size, (target, taken) in sums.items():
        assert target <= 3 * size + 1e-6 and abs(taken - target) <= 50
    assert mixed.where("taken > 3 * size or taken % greatest(size, 1) <> 0").isEmpty()
    assert by_id(mixed, "taken") == by_id(mixture.mixed_sizes(docs.repartition(7)), "taken")
    rows_out = mixture.mix_sources(docs)
    assert rows_out.columns == docs.columns
    assert rows_out.select(F.sum(mixture.word_count("text"))).first()[0] == sum(t for _, t in sums.values())


def test_targets_share_what_capped_sources_leave(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 500), ("c", 400), (None, 90)], "source string, source_size bigint")
    found = {r.source: r.target for r in mixture.source_targets(sizes).collect()}
    # Weights 5, 2, 1, 5 over 1000 words: a stops at 30 and the null source at 270; b and c share 700 as 2 to 1.
    assert found == pytest.approx({"a": 30, "b": 2 / 3 * 700, "c": 700 / 3, None: 270})


def test_winnowing_matches_brute_force(spark):
    texts = [prose(i, n) for i, n in enumerate([0, 1, 3, 4, 18, 19, 20, 60, 400])]
    df = winnowing.add_fingerprint(spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id int, text string"), "text", "print")
    hashed = df.select("doc_id", winnowing.hashes("print").alias("h"), winnowing.positions("print").alias("p"), F.transform(F.split("text", " "), lambda w: F.pmod(F.xxhash64(w), F.lit(winnowing.PRIME))).alias("w"))
    for row in hashed.orderBy("doc_id").collect():
        if len(texts[row.doc_id].split()) < winnowing.GRAM + winnowing.WINDOW - 1:
            continue
        grams = []
        for i in range(len(row.w) - winnowing.GRAM + 1):
            total = 0
            for word in row.w[i : i + winnowing.GRAM]:
                total = (total * winnowing.BASE + word) % winnowing.PRIME
            grams.append(total)
        chosen = []
        for i in range(len(grams) - winnowing.WINDOW + 1):
            at = max(range(i, i + winnowing.WINDOW), key=lambda j: (-grams[j], j))
            if at not in chosen:
                chosen.append(at)
        assert (row.p, row.h) == (chosen, [grams[i] for i in chosen])


def test_fingerprints_of_odd_texts(docs):
    prints = winnowing.add_fingerprint(docs, "text", "print")
    sizes = {r.doc_id: r.n for r in prints.select("doc_id", F.size("print").alias("n")).collect()}
    assert [sizes[i] for i in (0, 1, 2, 3)] == [0, 0, 0, 1]
    same = F.collect_set("print")
    assert prints.where("doc_id in (9, 0)").groupBy("doc_id").agg(F.size(same).alias("n")).where("n > 1").isEmpty()


@pytest.mark.parametrize("signs", ["山川風雲雪光朝谷橋庭石木火水金土日月星空", "กขคงจฉชซญฎฏฐฑฒณดตถทธ", "abcdefghijklmnopqrst"])
def test_texts_without_spaces_share_hashes_of_shared_passages(spark, signs):
    rnd = random.Random(8)
    start, shared, end, other = ("".join(rnd.choices(signs, k=n)) for n in (70, 60, 70, 200))
    df = spark.createDataFrame([(start + shared, shared + end, other)], "a string, b string, c string")
    for name in "abc":
        df = winnowing.add_fingerprint(df, name, f"{name}_print")
    a, b, c = (winnowing.hashes(f"{name}_print") for name in "abc")
    near, far = df.select(winnowing.likeness(a, b), winnowing.likeness(a, c)).first()
    assert near > 0.1 and far == 0


def test_related_licenses_are_told_apart():
    scanner = license_scan.LicenseScanner(license_scan.TEMPLATES)

    def found(text):
        return [x["license"] for x in scanner.scan(f"{prose(1, 30)} {text} {prose(2, 30)}")]

    for name, text in license_scan.TEMPLATES.items():
        assert found(text) == [name]
    assert found("licensed under the GNU General Public License, version 2") == ["GPL-2.0 reference"]
    # No such versions or licences: a near wording must not stand in for them.
    assert found("licensed under the GNU General Public License, version 9") == []
    assert found("Released under the BSD License") == []
    full = license_scan.TEMPLATES["GPL-2.0"]
    assert found(f"{full} {prose(3, 40)} {full}") == ["GPL-2.0"] * 2
    words = full.split()
    assert found(" ".join(words[:900] + words[1200:])) == ["GPL-2.0"]


def test_license_scan(spark, docs):
    notice = license_scan.TEMPLATES["MIT"].replace("copies of the Software, and", "copies of this Software and even")
    texts = [f"{prose(1, 50)}\n{notice}\n{prose(2, 50)}", f"Ünï {prose(4, 9)} Released under the MIT License. All rights reserved.", prose(7, 500)]
    found = license_scan.license_report(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"))
    rows = {r.doc_id: r.licenses for r in found.collect()}
    assert [x.license for x in rows[0]] == ["MIT"] and 0.95 < rows[0][0].coverage < 1
    assert texts[0][rows[0][0].start : rows[0][0].end].startswith("Permission is hereby")
    assert [texts[1][x.start : x.end] for x in rows[1]] == ["Released under the MIT License", "All rights reserved"]
    assert rows[2] == []
    assert license_scan.license_report(docs).where("size(licenses) > 0").isEmpty()


def test_scores_beat_word_frequencies(spark):
    # Two languages, the second one the first with reversed letters: what came before tells which.
    rows = [(i, prose(i, 150)[:: 1 if i % 2 else -1]) for i in range(300)] + [(900, None), (901, "Unseen wörds ✓")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    scores = context_mixing.model_scores(docs, F.col("doc_id") % 5 == 0).cache()
    held = scores.where("held_out").agg(F.sum("base_score"), F.sum("score")).first()
    assert scores.count() == len(rows) and held[1] > held[0]
    seen = Counter(w for i, t in rows if i % 5 for w in (t or "").lower().split())
    ends = sum(1 for i, _ in rows if i % 5)
    total, kinds = sum(seen.values()) + ends, len(seen) + 1
    for r in scores.collect():
        words = (dict(rows)[r.doc_id] or "").lower().split()
        base = sum(np.log10((n + 0.1) / (total + 0.1 * (kinds + 1))) for n in [*(seen[w] for w in words), ends])
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words) + 1, 1 + sum(seen[w] > 0 for w in words), total)
        assert r.base_score == pytest.approx(base)


def test_weights_fitted_to_training_texts_score_short_texts_better(spark, monkeypatch):
    rows = [(i, prose(i, 15 if i % 5 == 0 else 150)[:: 1 if i % 2 else -1]) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")

    def held_out_score():
        scores = context_mixing.model_scores(docs, F.col("doc_id") % 5 == 0)
        return scores.where("held_out").agg(F.sum("score")).first()[0]

    fitted = held_out_score()
    monkeypatch.setattr(context_mixing, "_fit", lambda texts, codes, table: context_mixing.WEIGHTS)
    assert fitted > held_out_score()


def test_every_training_text_moves_the_weights(spark):
    codes = spark.sparkContext.broadcast(context_mixing.ContextMixer([(b"the", 9), (b"wind", 5)], 4, 1, 12))
    for i in range(4):
        texts = spark.createDataFrame([(prose(i, 50).encode(),)], "text binary")
        _, weights = context_mixing._train(texts, codes)
        assert np.isfinite(weights).all() and not np.allclose(weights, context_mixing.WEIGHTS)


def test_code_tree_is_a_complete_code():
    tree = context_mixing.CodeTree(np.array([5.0, 1, 1, 8, 3, 40]))
    assert sum(2.0 ** -tree.depth) == 1
    owner, at = tree.path(np.arange(6))
    codes = [tuple(tree.bit[at[owner == i]]) for i in range(6)]
    assert len(set(codes)) == 6 and min(codes, key=len) == codes[5]


def test_empty_tables(spark, docs, tmp_path):
    none = docs.limit(0)
    token_files.write_token_files(none, f"{tmp_path}/none", tokenizer("word_bpe_49k.json"))
    for df in (
        packing.pack_documents(none, tokenizer("byte_bpe_50k.json")),
        simhash.near_duplicate_groups(none),
        simhash.drop_near_duplicates(none),
        mixture.mixed_sizes(none),
        mixture.mix_sources(none),
        license_scan.license_report(none),
        token_files.read_token_files(spark, f"{tmp_path}/none"),
        none.select(repetition.quality_report("text"), token_counts.token_count("text", tokenizer("piece_bpe_32k.model"))),
        context_mixing.model_scores(none, F.lit(False)),
    ):
        assert df.collect() == []


def test_pipeline_steps_take_odd_rows(spark, docs):
    import corpus_pipeline

    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, "").columns == docs.columns, name
    assert corpus_pipeline.STAGES[-1][1](spark, docs, "").count() > 0
    digest = hashlib.sha256(prose(3, 60).encode()).hexdigest()
    unique = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert unique.where(F.sha2("text", 256) == digest).count() == 1


def test_equally_frequent_pairs_count_by_their_length():
    """The verdict doesn't depend on how words are hashed."""
    words = ["a b"] * 3 + ["longest words"] * 3
    text = " x1 ".join(w + f" y{i}" for i, w in enumerate(words)).encode()
    share = repetition.measure(text)[5]
    assert share >= 3 * len(b"longestwords") / len(text.replace(b" ", b""))


def test_columns_with_names_like_working_ones_stay(spark):
    docs = spark.createDataFrame([(1, "a b c", 7, 8)], "doc_id bigint, text string, _own int, _key int")
    assert winnowing.add_fingerprint(docs, "text", "own").first()._own == 7
    assert simhash.drop_near_duplicates(docs).first()._key == 8
