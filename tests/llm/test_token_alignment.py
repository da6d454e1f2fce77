"""Alignment of two tokenizers against a plain search for common ends. Texts are made up for the tests."""

import hashlib
import os
import random
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest

from skyledger.llm import token_alignment
from skyledger.llm.token_alignment import _aligner, alignment_report, shared_cuts

A, B = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
TEXTS = [
    "The quick brown fox, the lazy dog.", "The quick\tbrown\n\nfox  ends here ", "  led by spaces", "ends in a tab\t", "Über die Straße — naïve café…",
    "中文没有空格的文本。", "a\r\nb }\r\n{\r", "<|endoftext|> is text, <s> too", "", None, "▁ is not a space", "　wide　space\x85", "\n", " ", "x" * 3000,
    "=" * 777 + " " * 50 + "-" * 99, "🙂🙃 \x00 \x1c\x1d", "The quick brown fox, the lazy dog.", "é ﬁ ½", "12345678901234567890 3.14159",
]


def plain_alignment(text):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer
    from tokenizers.decoders import ByteLevel

    a_file, b_file = Tokenizer.from_file(A), SentencePieceProcessor(model_file=B)
    a_file.encode_special_tokens = True
    if not text:
        return None
    a = a_file.encode(" " + text, add_special_tokens=False)
    a_ends = {end: i + 1 for i, end in enumerate(accumulate(map(len, a.tokens)))}  # one letter for each byte
    b, b_ends, whole = b_file.encode(text), {}, b""
    for i, token in enumerate(b):
        piece = b_file.id_to_piece(token)
        whole += bytes([int(piece[1:-1], 16)]) if b_file.is_byte(token) else piece.replace("▁", " ").encode()
        b_ends[len(whole)] = i + 1
    if whole != (" " + text).encode() or ByteLevel().decode(a.tokens) != " " + text:
        return None
    cuts = sorted(set(a_ends) & set(b_ends))
    groups, at = [], (0, 0)
    for cut in cuts:
        to = a_ends[cut], b_ends[cut]
        groups.append((a.ids[at[0] : to[0]], b[at[1] : to[1]]))
        at = to
    return groups


def expected(texts):
    aligned = [plain_alignment(t) for t in texts]
    links = [Counter((i, j) for left, right in groups or [] for i in left for j in right) for groups in aligned]
    docs = Counter(pair for one in links for pair in one)
    highest = {}
    for (i, _), n in docs.items():
        highest[i] = max(highest.get(i, 0), n)
    for groups, one in zip(aligned, links):
        text = ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups or [])
        yield (
            sum(len(x) for x, _ in groups or []), sum(len(y) for _, y in groups or []), len(groups or []), sum(one.values()),
            sum(n for pair, n in one.items() if docs[pair] == highest[pair[0]]), sum(n * docs[pair] for pair, n in one.items()),
            hashlib.sha256(text.encode()).hexdigest() if groups else "",
        )


@pytest.mark.parametrize("shared_pairs", [1 << 20, 5])
def test_same_as_a_plain_search(spark, shared_pairs):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id bigint, text string, row string")
    rows = alignment_report(docs, A, B, shared_pairs).orderBy("doc_id").collect()
    wanted = list(expected(TEXTS))
    for row, text, want in zip(rows, TEXTS, wanted, strict=True):
        assert tuple(row)[1:] == want, text


def test_words_of_real_texts(spark, small):
    """Remembered words give what aligning whole texts gives."""
    texts = [r.text for r in spark.read.parquet(f"{small}/documents.parquet").select("text").collect()]
    aligner = _aligner(A, B)
    for text, parts in zip(texts, aligner.align(texts), strict=True):
        whole = aligner._whole(text) if text else None
        assert (parts and "".join(p.text for p in parts)) == (whole and whole.text)


def test_cuts_are_all_common_ends():
    made = random.Random(3)
    for _ in range(300):
        last = made.randint(1, 60)
        a, b = (sorted({last, *made.sample(range(1, last + 1), made.randint(0, last))}) for _ in range(2))
        common = sorted(set(a) & set(b))
        assert shared_cuts(np.array(a), np.array(b)).tolist() == [a.index(c) for c in common]


def test_large_groups(monkeypatch):
    """Links counted by pair are those listed one by one."""
    found = []
    for largest in (0, 1000):
        monkeypatch.setattr(token_alignment, "LARGE_GROUP", largest)
        parts = token_alignment.TokenAligner(A, B).align(["Größenwahn 123456789 antidisestablishmentarianism"])[0]
        links = Counter(code for p in parts for code in np.frombuffer(p.codes, "<i8").tolist())
        for code, n in (link for p in parts for link in p.many):
            links[code] += n
        found.append(links)
    assert found[0] == found[1] and found[0]


def test_no_documents(spark):
    assert alignment_report(spark.createDataFrame([], "doc_id bigint, text string"), A, B).collect() == []
