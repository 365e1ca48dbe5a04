"""Token ids of whole texts, encoded inside Spark tasks."""

from __future__ import annotations

import json
import os
from functools import lru_cache
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Token ids of words that one Python worker remembers before it forgets those that are not in use.
REMEMBERED_IDS = 1_200_000

#: Bytes of text whose words are held in memory at a time; a longer text is held by itself.
BYTES_AT_ONCE = 2_000_000

#: New words that are encoded as one text.
WORDS_AT_ONCE = 500


class TextEncoder:
    """Encodes texts with a `tokenizers` file and appends an end id to each.

    A byte-level tokenizer never lets a token cross the start of a single space, so a text may be
    encoded word by word; words repeat, and each distinct one is encoded once and remembered.
    Texts where that rule does not hold, texts that spell out a special token, and all texts of other
    tokenizers are encoded whole.
    """

    def __init__(self, tokenizer_file: str, end_id: int = 0):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.end = np.array([end_id], "<u4").tobytes()
        with open(tokenizer_file, encoding="utf-8") as f:
            spec = json.load(f)
        split = spec.get("pre_tokenizer") or {}
        self.by_word = (
            spec["model"]["type"] == "BPE" and split.get("type") == "ByteLevel" and split.get("use_regex", True)
            and not split.get("add_prefix_space") and spec.get("normalizer") is None
        )
        self.special = [t["content"] for t in spec.get("added_tokens") or []]
        # A byte-level vocabulary writes a space as this letter, and only a word's first token holds one.
        vocabulary = self.tokenizer.get_vocab()
        self.starts_word = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
        self.starts_word[[i for t, i in vocabulary.items() if t.startswith("Ġ")]] = True
        self.forget()

    def forget(self) -> None:
        """Give the word memory back. To be called at the end of a task: Spark keeps workers for other stages."""
        self.row: dict[str, int] = {}  # of words that follow a space
        self.ids, self.offsets = np.zeros(0, "<u4"), np.zeros(1, np.int64)
        pa.default_memory_pool().release_unused()

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Little-endian unsigned 32-bit ids of each text, the end id last; a null text is empty."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        size = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
        found, a = [], 0
        while a < len(texts):
            b = max(a + 1, int(np.searchsorted(size, (size[a - 1] if a else 0) + BYTES_AT_ONCE, "right")))
            some = texts.slice(a, b - a)
            found += self._by_word(some) if self.by_word else self._whole(some.to_pylist())
            a = b
        return [ids + self.end for ids in found]

    def _by_word(self, texts: pa.Array) -> list[bytes]:
        words = pc.split_pattern(texts, " ")
        first = words.offsets.to_numpy() - words.offsets[0].as_py()
        coded = words.flatten().dictionary_encode()
        at, distinct = coded.indices.to_numpy(), coded.dictionary
        trimmed = pc.equal(pc.utf8_ltrim_whitespace(distinct), distinct), pc.equal(pc.utf8_rtrim_whitespace(distinct), distinct)
        opens, closes = (~x.to_numpy(zero_copy_only=False) | (pc.binary_length(distinct).to_numpy() == 0) for x in trimmed)

        # A space between other white space belongs to a longer run, which the tokenizer cuts differently.
        in_run = np.append(closes[at[:-1]] & opens[at[1:]], False)
        in_run[first[1:] - 1] = False
        whole = np.add.reduceat(in_run, first[:-1]) > 0
        for token in self.special:
            whole |= pc.match_substring(texts, token).to_numpy(zero_copy_only=False)

        heads = distinct.take(pa.array(at[first[:-1]])).to_pylist()
        heads = self._whole([t.as_py() if w else h for t, h, w in zip(texts, heads, whole.tolist(), strict=True)] if whole.any() else heads)
        rows = self._rows(distinct, opens | closes)[np.delete(at, first[:-1])]
        ends = np.append(0, np.cumsum(np.diff(self.offsets)[rows]))
        ids = pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), pa.array(self.ids)).take(pa.array(rows)).flatten().to_numpy()
        ends = ends[first - np.arange(len(first))]
        return [h if w else h + ids[a:b].tobytes() for h, w, a, b in zip(heads, whole.tolist(), ends[:-1].tolist(), ends[1:].tolist(), strict=True)]

    def _rows(self, distinct: pa.Array, spaced: np.ndarray) -> np.ndarray:
        """Where the ids of each word are remembered; new words are encoded."""
        words = distinct.to_pylist()
        rows = np.fromiter(map(self.row.get, words, repeat(-1)), np.int64, len(words))
        if len(self.ids) > REMEMBERED_IDS:
            self._keep(words, rows)
        new = np.flatnonzero(rows < 0)
        plain, odd = new[~spaced[new]], new[spaced[new]]
        found, sizes = [self.ids], [np.diff(self.offsets)]
        lines = [" " + " ".join([words[i] for i in plain[a:a + WORDS_AT_ONCE].tolist()]) for a in range(0, len(plain), WORDS_AT_ONCE)]
        for ids in self._encoded(lines):
            found.append(ids)
            sizes.append(np.diff(np.append(np.flatnonzero(self.starts_word[ids]), len(ids))))
        for ids in self._encoded([" " + words[i] for i in odd.tolist()]):
            found.append(ids)
            sizes.append(np.array([len(ids)]))
        rows[np.append(plain, odd)] = np.arange(len(new)) + len(self.row)
        self.row.update(zip([words[i] for i in np.append(plain, odd).tolist()], range(len(self.row), len(self.row) + len(new)), strict=True))
        self.ids, self.offsets = np.concatenate(found), np.append(0, np.cumsum(np.concatenate(sizes)))
        return rows

    def _keep(self, words: list[str], rows: np.ndarray) -> None:
        """Forget all words but those of `words` that are known, and number these anew in `rows`."""
        known = np.flatnonzero(rows >= 0)
        store = pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), pa.array(self.ids)).take(pa.array(rows[known]))
        self.offsets, self.ids = store.offsets.to_numpy().astype(np.int64), store.flatten().to_numpy()
        rows[known] = np.arange(len(known))
        self.row = dict(zip([words[i] for i in known.tolist()], range(len(known)), strict=True))

    def _encoded(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, "<u4") for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _whole(self, texts: list[str]) -> list[bytes]:
        return [ids.tobytes() for ids in self._encoded(texts)]


@lru_cache(maxsize=2)
def encoder(tokenizer_file: str, end_id: int = 0) -> TextEncoder:
    """One encoder per Python worker; later tasks of the worker use it again."""
    return TextEncoder(tokenizer_file, end_id)
