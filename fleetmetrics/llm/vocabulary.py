"""Tokenizer files applied to whole batches of texts.

Invented, misspelt and joined words make up most of a web corpus' vocabulary but a small
part of its running text. Each task therefore encodes a distinct word once, remembers the
result in flat arrays of bounded size, and maps the words of later batches onto it.
"""

import json
import os
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fleetmetrics.llm import words

MEMO_BYTES = 96 << 20
#: Bytes of encoded words that a worker remembers. Looking words up takes as much again.
ENCODED_BYTES = 16 << 20
#: Texts that the tokenizer gets at once. What it returns takes a hundred bytes and more a token.
TEXTS_AT_ONCE = 128


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; ``folder`` defaults to the variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class WordMemo:
    """The id sequence of every distinct word met so far, up to ``most`` bytes.

    ``encode`` takes distinct words and returns their ids end to end and each one's length.
    A full memo is dropped and filled anew, so results never depend on it.
    """

    def __init__(self, encode: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]], most: int = MEMO_BYTES):
        self._encode, self._most = encode, most
        self._clear()

    def _clear(self) -> None:
        self._known = pa.array([], pa.large_string())
        self.ids = np.zeros(0, np.uint32)
        self.starts = np.zeros(1, np.int64)

    def positions(self, distinct: pa.Array) -> np.ndarray:
        """Where each word stands in ``starts``; unknown words are encoded first."""
        if self._known.nbytes + self.ids.nbytes + self.starts.nbytes > self._most:
            self._clear()
        found = pc.index_in(distinct, value_set=self._known)
        missing = found.is_null()
        new = distinct.filter(missing)
        found = pc.fill_null(found, -1).to_numpy().astype(np.int64)
        if len(new):
            ids, counts = self._encode(new)
            found[found < 0] = len(self._known) + np.arange(len(new))
            self._known = pa.concat_arrays([self._known, new])
            self.ids = np.concatenate([self.ids, ids.astype(np.uint32)])
            self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(counts)])
        return found


class WordEncoder:
    """Ids of texts by a ``tokenizers`` file, without added special tokens.

    A vocabulary that marks word ends and drops white space encodes each word between
    spaces on its own, so words go through a memo. Any other file encodes whole texts.
    """

    #: Words that are one run of Latin letters, perhaps with marks behind: one or two units.
    PLAIN = r"^[A-Za-z\x{C0}-\x{D6}\x{D8}-\x{F6}\x{F8}-\x{12F}\x{131}-\x{17F}]+[.,!?;:]*$"
    MARKED = r"[.,!?;:]$"
    BLOCK = 256

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            described = json.load(file)
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        suffix = described["model"].get("end_of_word_suffix")
        splits = (described.get("pre_tokenizer") or {}).get("pretokenizers", [])
        by_word = suffix and any(
            s["type"] == "Split" and s["invert"] and s["behavior"] == "Removed" and r"[^\s" in s["pattern"].get("Regex", "")
            for s in splits
        )
        self._memo = WordMemo(self._encode_words, ENCODED_BYTES) if by_word else None
        if by_word:
            vocabulary = self._tokenizer.get_vocab()
            self._ends = np.zeros(max(vocabulary.values()) + 1, bool)
            self._ends[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True

    def _each(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encoded = [np.zeros(0, np.uint32)]
        for start in range(0, len(texts), TEXTS_AT_ONCE):
            some = self._tokenizer.encode_batch_fast(texts[start : start + TEXTS_AT_ONCE], add_special_tokens=False)
            encoded += [np.array(e.ids, np.uint32) for e in some]
        return np.concatenate(encoded), np.fromiter(map(len, encoded[1:]), np.int64, len(texts))

    def _encode_words(self, new: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode plain words in joined blocks, cut where units end; the others one by one."""
        plain = pc.match_substring_regex(new, self.PLAIN)
        units = 1 + pc.match_substring_regex(new.filter(plain), self.MARKED).to_numpy(zero_copy_only=False).astype(np.int64)
        joined = new.filter(plain).to_pylist()
        blocks = [" ".join(joined[i : i + self.BLOCK]) for i in range(0, len(joined), self.BLOCK)]
        ids, _ = self._each(blocks)
        ends = np.flatnonzero(self._ends[ids]) + 1
        if len(ends) != units.sum():
            return self._each(new.to_pylist())
        plain_counts = np.diff(ends[np.cumsum(units) - 1], prepend=0) if len(joined) else np.zeros(0, np.int64)
        other_ids, other_counts = self._each(new.filter(pc.invert(plain)).to_pylist())
        # Both kinds back into the order of the words.
        is_plain = plain.to_numpy(zero_copy_only=False)
        counts = np.zeros(len(new), np.int64)
        counts[is_plain], counts[~is_plain] = plain_counts, other_counts
        of_plain = np.repeat(is_plain, counts)
        out = np.zeros(len(of_plain), np.uint32)
        out[of_plain], out[~of_plain] = ids, other_ids
        return out, counts

    def encode(self, column: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, and where each text starts (and the last ends)."""
        if self._memo is None:
            ids, counts = self._each(column.to_pylist())
            return ids, np.concatenate([[0], np.cumsum(counts)])
        starts, found = words.split(column)
        index, distinct = words.distinct(found)
        place = self._memo.positions(distinct)[index]
        first, counts = self._memo.starts[place], np.diff(self._memo.starts)[place]
        ends = np.concatenate([[0], np.cumsum(counts)])
        take = np.repeat((first - ends[:-1]).astype(np.int32), counts)
        take += np.arange(len(take), dtype=np.int32)
        return self._memo.ids[take], ends[starts]


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """The encoder of a file, kept with its words for all tasks of a Python worker."""
    return WordEncoder(path)


class PieceCounter:
    """Numbers of pieces of texts by a ``sentencepiece`` file, without begin or end marks.

    Pieces of the vocabulary never hold a space behind another character, so no piece
    spans the place before a space: a text's count is the sum over its words, each with
    the spaces before it. Files of which this does not hold count whole texts.
    """

    SPACE = "▁"

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self._model = SentencePieceProcessor(model_file=path)
        pieces = [self._model.id_to_piece(i) for i in range(self._model.get_piece_size())]
        kept = [self._model.encode(t, out_type=str) for t in (" a  b ", "Àﬁ")]
        self._by_word = not any(self.SPACE in p.lstrip(self.SPACE) for p in pieces) and [
            "".join(p) for p in kept
        ] == [f"{self.SPACE * 2}a{self.SPACE * 2}b{self.SPACE}", f"{self.SPACE}Àﬁ"]
        one, spaced = self._whole(["a", "a "])
        self._last_space = spaced - one
        self._memo = WordMemo(self._count_words)

    def _count_words(self, new: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        counts = self._whole(new.to_pylist())
        # Words are split at the space before them; nothing behind it is a space at the end of a text.
        counts[pc.equal(new, "").to_numpy(zero_copy_only=False)] = self._last_space
        return counts, np.ones(len(new), np.int64)

    def _whole(self, texts: list[str]) -> np.ndarray:
        encoded = self._model.encode(texts, num_threads=1)
        return np.fromiter(map(len, encoded), np.int64, len(encoded))

    def count(self, column: pa.LargeStringArray) -> np.ndarray:
        """Pieces of each text."""
        if not self._by_word:
            return self._whole(column.to_pylist())
        # The model takes its space mark for a space, so the mark is free to part words.
        column = pc.replace_substring(column, self.SPACE, " ")
        counts = np.zeros(len(column), np.int64)
        runs = pc.match_substring_regex(column, "^ |  ")
        for has_runs in (False, True):
            chosen = pc.and_(pc.equal(runs, has_runs), pc.not_equal(column, ""))
            texts = column.filter(chosen)
            if not len(texts):
                continue
            if has_runs:  # only the first space behind a word parts it from the next
                texts = pc.replace_substring_regex(texts, "([^ ]) ", rf"\1{self.SPACE}")
            parts = pc.split_pattern(texts, self.SPACE if has_runs else " ")
            index, distinct = words.distinct(parts.values)
            place = self._memo.positions(distinct)
            counts[chosen.to_numpy(zero_copy_only=False)] = words.sums(self._memo.ids[place].astype(np.int64)[index], parts.offsets.to_numpy())
        return counts
