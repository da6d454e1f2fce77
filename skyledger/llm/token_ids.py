"""Token ids of whole texts, as the ``tokenizers`` library gives them for a tokenizer file.

Byte-level BPE files are encoded by ``tiktoken``, which gives the same ids faster and remembers nothing between texts.
So are files that mark the ends of small-letter words, once each of a text's words is set apart by a space.

For other files, recurring words are encoded once per process. Their tokenizers never
join characters across the start of a white-space run, so a text's ids are those of its
words, each with the white space before it. Words recur, so most ids come from a
dictionary; the library encodes the rest in batches.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from array import array
from collections.abc import Iterable
from functools import lru_cache
from itertools import islice

import numpy as np

#: Words remembered by one process. Beyond it, the half met last is forgotten.
REMEMBERED = 800_000

_SPACE = "\t-\r \x85\xa0  -     　"
_SPACED_WORD = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")
_CLOSING = ".,;:!?)"


#: How the byte-level pre-tokenizer cuts a text into words.
_BYTE_LEVEL_WORD = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"


def byte_letters() -> dict[str, int]:
    """The letter that byte-level BPE files write for each byte: printable bytes stand for themselves."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in plain]
    return {chr(byte): byte for byte in plain} | {chr(256 + i): byte for i, byte in enumerate(others)}


class ByteLevelEncoder:
    """Encodes texts with a byte-level BPE file whose ids rise in the order of its merges."""

    def __init__(self, path: str):
        from tiktoken import Encoding

        with open(path, encoding="utf-8") as file:
            described = json.load(file)
        special = {token["content"]: token["id"] for token in described["added_tokens"]}
        letters = byte_letters()
        ranks = {bytes(map(letters.__getitem__, token)): i for token, i in described["model"]["vocab"].items() if token not in special}
        self._encoding = Encoding(path, pat_str=_BYTE_LEVEL_WORD, mergeable_ranks=ranks, special_tokens=special)

    @staticmethod
    def reads(path: str) -> bool:
        """Whether this class gives the library's ids for a tokenizer file."""
        with open(path, encoding="utf-8") as file:
            described = json.load(file)
        cut, model = described["pre_tokenizer"] or {}, described["model"]
        if described["normalizer"] or model.get("type") != "BPE" or cut.get("type") != "ByteLevel" or cut.get("add_prefix_space") or not cut.get("use_regex", True):
            return False
        if any(model.get(option) for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")):
            return False
        if any(token["single_word"] or token["lstrip"] or token["rstrip"] for token in described["added_tokens"]):
            return False
        merged = [model["vocab"]["".join(pair if isinstance(pair, list) else pair.split(" "))] for pair in model["merges"]]
        return merged == sorted(merged)

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers; none for a null text."""
        encode = self._encoding.encode_to_numpy
        return [encode(text or "", allowed_special="all").astype("<u4", copy=False).tobytes() for text in texts]


class WordEncoder:
    """Encodes texts with any tokenizer file that keeps words apart, without added special tokens."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        normalizer = self._tokenizer.normalizer
        self._small_letters = normalizer is not None and normalizer.normalize_str("A") == "a"
        # Where white space gives no token, words need not be told apart by what precedes them.
        self._drops_space = self._library_ids([" \n"]) == [b""]
        tokens = [self._tokenizer.id_to_token(i) or "" for i in range(self._tokenizer.get_vocab_size())]
        self._last = np.array([token.endswith("</w>") for token in tokens])
        self._first = np.array([token.startswith("Ġ") for token in tokens])
        self._after_space: dict[str, bytes] = {}  # ids of a space and the word
        self._as_is: dict[str, bytes] = {}

    def _library_ids(self, texts: list[str]) -> list[bytes]:
        encoded = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array("I", x.ids).tobytes() for x in encoded]

    def _spaced_ids(self, words: list[str]) -> list[bytes]:
        """The ids of each word after a space.

        Words of letters only are encoded as one text, which costs the library less. The
        tokens that open or close a word tell them apart.
        """
        plain = [word for word in words if word.isalpha()]
        found = {}
        if plain:
            ids = np.array(self._tokenizer.encode_batch_fast([" " + " ".join(plain)], add_special_tokens=False)[0].ids, "<u4")
            cuts = np.flatnonzero(self._last[ids]) + 1 if self._last.any() else np.append(np.flatnonzero(self._first[ids])[1:], len(ids))
            if len(cuts) == len(plain):
                data, ends = ids.tobytes(), (cuts * 4).tolist()
                found = {word: data[a:b] for word, a, b in zip(plain, [0, *ends], ends, strict=False)}
        rest = [word for word in words if word not in found]
        found.update(zip(rest, self._library_ids([" " + word for word in rest]), strict=True))
        return [found[word] for word in words]

    def _learn(self, known: dict[str, bytes], words: list[list[str]], spaced: bool) -> dict[str, bytes]:
        """Add the ids of new words, and return the dictionary that has all of ``words``.

        Closing marks after a letter or digit are tokens of their own.
        """
        if len(known) > REMEMBERED:  # the words met first recur most
            known = dict(islice(known.items(), REMEMBERED // 2))
        new = set().union(*words).difference(known)
        stems, tails = {}, {}
        for word in new:
            stem = word.rstrip(_CLOSING)
            last = stem[-1:]
            if len(stem) < len(word) and last.isascii() and last.isalnum():
                tails[word] = word[len(stem) :]
            else:
                stem = word
            stems[word] = stem.lower() if self._small_letters and stem.isascii() and "<" not in stem else stem
        unknown = list(set(stems.values()).difference(known))
        known.update(zip(unknown, self._spaced_ids(unknown) if spaced else self._library_ids(unknown), strict=True))
        marks = list(set(tails.values()))
        ids = dict(zip(marks, self._library_ids(marks), strict=True)) | {"": b""}
        known.update([(word, known[stem] + ids[tails.get(word, "")]) for word, stem in stems.items()])
        return known

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers; none for a null text."""
        spaced, first, lines = [], [], []
        for text in texts:
            text = text or ""
            words, gaps = text.split(), text.count(" ") + text.count("\n")
            if len(words) == gaps + 1 and len("".join(words)) + gaps == len(text):
                # All white space is single spaces and line feeds between two words.
                if self._drops_space:
                    cut = [words]
                    first.append([""])
                else:
                    cut = [line.split(" ") for line in text.split("\n")]
                    first.append([line[0] if i == 0 else "\n" + line[0] for i, line in enumerate(cut)])
                    for line in cut:
                        del line[0]
                spaced += cut
                lines.append(len(cut))
            else:
                first.append(_SPACED_WORD.findall(text))
                lines.append(0)
        self._after_space = self._learn(self._after_space, spaced, True)
        self._as_is = self._learn(self._as_is, first, False)
        after_space, as_is = self._after_space.__getitem__, self._as_is.__getitem__
        out, line = [], iter(spaced)
        for words, n in zip(first, lines, strict=True):
            if n:
                out.append(b"".join([as_is(word) + b"".join(map(after_space, next(line))) for word in words]))
            else:
                out.append(b"".join(map(as_is, words)))
        return out


class WordEndEncoder(WordEncoder):
    """Encodes texts with a BPE file that ignores case and white space and marks the end of each word.

    The space put after each word stands for that mark. The library itself tells how it
    writes and cuts each character, once per process. Texts that have special tokens or
    a character that it writes as several are encoded by their words.
    """

    _SUFFIX = "</w>"
    _NORMALIZERS = [{"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": "\\s+"}, "content": " "}, {"type": "Lowercase"}]
    _WORD = "'s|'t|'re|'ve|'m|'ll|'d|[\\p{L}]+|[\\p{N}]|[^\\s\\p{L}\\p{N}]+"
    _UNKNOWN, _SPACE, _LETTER, _NUMBER, _OTHER, _IRREGULAR = range(6)
    #: The kind of a character, by the number of words it makes between two letters and between two marks.
    _KINDS = {(2, 2): _SPACE, (1, 3): _LETTER, (3, 3): _NUMBER, (3, 1): _OTHER}

    def __init__(self, path: str):
        from tiktoken import Encoding

        super().__init__(path)
        with open(path, encoding="utf-8") as file:
            described = json.load(file)
        self._special = [token["content"] for token in described["added_tokens"]]
        letters = byte_letters() | {" ": ord(" ")}
        vocab = {re.sub(f"(?<=.){self._SUFFIX}$", " ", token): i for token, i in described["model"]["vocab"].items() if token not in self._special}
        ranks = {bytes(map(letters.__getitem__, token)): i for token, i in vocab.items()}
        self._encoding = Encoding(path, pat_str="[^ ]+ ", mergeable_ranks=ranks, special_tokens={})
        self._kind = np.zeros(0x110000, np.uint8)
        self._written = np.arange(0x110000, dtype="<u4")
        self._meet(range(128))

    @classmethod
    def reads(cls, path: str) -> bool:
        """Whether this class gives the library's ids for a tokenizer file."""
        with open(path, encoding="utf-8") as file:
            described = json.load(file)
        model, vocab = described["model"], described["model"]["vocab"]
        if model.get("type") != "BPE" or model.get("end_of_word_suffix") != cls._SUFFIX or model.get("dropout") or model.get("continuing_subword_prefix"):
            return False
        if (described["normalizer"] or {}).get("normalizers") != cls._NORMALIZERS:
            return False
        split, *level = (described["pre_tokenizer"] or {}).get("pretokenizers") or [{}]
        if split != {"type": "Split", "pattern": {"Regex": cls._WORD}, "behavior": "Removed", "invert": True}:
            return False
        if [(step["type"], step["add_prefix_space"], step["use_regex"]) for step in level] != [("ByteLevel", False, False)]:
            return False
        merged = [vocab["".join(pair if isinstance(pair, list) else pair.split(" "))] for pair in model["merges"]]
        letters = byte_letters()
        ends = [vocab.get(letter + cls._SUFFIX, len(vocab)) for letter in letters]
        return merged == sorted(merged) and max(ends) < merged[0] and all(letter in vocab for letter in letters)

    def _meet(self, characters: Iterable[int]) -> None:
        """Ask the library how it writes these characters and what kind they are."""
        cut = self._tokenizer.pre_tokenizer.pre_tokenize_str
        for code in characters:
            written = self._tokenizer.normalizer.normalize_str(chr(code))
            kind = self._IRREGULAR
            if len(written) == 1 and unicodedata.category(chr(code)) != "Cn":
                kind = self._KINDS[len(cut(f"a{written}a")), len(cut(f"!{written}!"))]
                self._written[code] = ord(written)
            self._kind[code] = kind

    def _spaced(self, text: str) -> str | None:
        """The text as the library writes it, with a space after each word; None if it has an irregular character."""
        if text.isascii():
            codes = np.frombuffer(f"{text}   ".encode(), np.uint8)
        else:
            codes = np.frombuffer(f"{unicodedata.normalize('NFC', text)}   ".encode("utf-32-le"), "<u4")
        kind = self._kind.take(codes)
        if codes.itemsize > 1:
            if not kind.all():
                self._meet(np.unique(codes[kind == self._UNKNOWN]).tolist())
                kind = self._kind.take(codes)
            if (kind == self._IRREGULAR).any():
                return None
        codes = self._written.take(codes).astype(codes.dtype)
        begins = kind[1:] != kind[:-1]
        begins |= kind[1:] == self._NUMBER
        if "'" in text:
            at = np.flatnonzero(codes == ord("'"))
            at = at[(at == 0) | (kind[at - 1] != self._OTHER)]
            after, then = codes[at + 1], codes[at + 2]
            short = np.isin(after, list(b"stmd"))
            long = np.isin(after, list(b"rv")) & (then == ord("e")) | (after == ord("l")) & (then == ord("l"))
            begins[at[short | long]] = False
            begins[at[short] + 1] = True
            begins[at[long] + 2] = True
        place = np.flatnonzero(begins) + 1
        place = place[(kind[place] != self._SPACE) & (kind[place - 1] != self._SPACE)]
        return str(np.insert(codes, place, ord(" ")).data, "ascii" if codes.itemsize == 1 else "utf-32-le")

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers; none for a null text."""
        spaced = [None if any(token in text for token in self._special) else self._spaced(text) for text in (text or "" for text in texts)]
        others = iter(super().encode([text for text, ready in zip(texts, spaced, strict=True) if ready is None]))
        encode = self._encoding.encode_ordinary
        return [next(others) if ready is None else array("I", encode(ready)).tobytes() for ready in spaced]


@lru_cache(maxsize=2)
def token_encoder(path: str) -> ByteLevelEncoder | WordEncoder:
    """This process's encoder for a tokenizer file."""
    kinds = (ByteLevelEncoder, WordEndEncoder)
    return next((kind for kind in kinds if kind.reads(path)), WordEncoder)(path)
