"""Token files and token counts against the tokenizer libraries."""

import glob
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
import zstandard

from fleetmetrics.llm import token_counts, token_files
from fleetmetrics.llm.vocabulary import PieceCounter, tokenizer_file
from tests.llm.documents import ODD, odd_documents


def _encoded():
    tokenizer = tokenizers.Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    ordered = sorted(ODD, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or ""))
    return [(i, [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1]) for i, t, _ in ordered]


def test_files_hold_the_ids_of_the_library(spark, scratch):
    index = token_files.write_tokens(odd_documents(spark), scratch, tokenizer_file("word_bpe_49k.json"))
    want, start = [], 0
    for doc_id, ids in _encoded():
        want.append((doc_id, start, ids))
        start += len(ids)
    got = [tuple(r) for r in token_files.read_tokens(index, scratch).collect()]
    assert sorted(got, key=lambda r: r[1]) == want
    digests = token_files.token_digests(index.filter("doc_id = 2"), scratch).collect()
    assert [tuple(r) for r in digests] == [
        (i, s, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())) for i, s, ids in want if i == 2
    ]

    # Any Zstandard reader gets the same ids from the files alone.
    whole = []
    for path in sorted(glob.glob(f"{scratch}/tokens-*.zst")):
        with open(path, "rb") as file, zstandard.ZstdDecompressor().stream_reader(file, read_across_frames=True) as plain:
            whole += np.frombuffer(plain.read(), "<u4").tolist()
    assert whole == [i for _, _, ids in want for i in ids]


def test_reader_opens_only_wanted_frames_and_checks_them(scratch):
    ids = np.arange(3 * token_files.FRAME_IDS + 5, dtype=np.uint32)
    writer = token_files.ShardWriter(scratch, "x.zst")
    for part in np.array_split(ids, 7):
        writer.append(part)
    writer.close()
    with open(f"{scratch}/x.zst", "r+b") as file:  # damage the first frame
        file.seek(100)
        file.write(b"\xff" * 50)
    reader = token_files.ShardReader(scratch, "x.zst")
    start = token_files.FRAME_IDS
    assert reader.read(start, start + 9).tolist() == ids[start : 2 * start + 9].tolist()
    assert reader.read(len(ids) - 2, 2).tolist() == ids[-2:].tolist()
    with pytest.raises((ValueError, zstandard.ZstdError)):
        reader.read(0, 10)


def test_no_documents_give_no_tokens(spark, scratch):
    index = token_files.write_tokens(odd_documents(spark).limit(0), scratch, tokenizer_file("word_bpe_49k.json"))
    assert token_files.token_digests(index, scratch).count() == 0


def test_counts_are_those_of_the_library(spark):
    model = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    want = [(i, len((t or "").encode()), len(model.encode(t or ""))) for i, t, _ in ODD]
    got = token_counts.count_tokens(odd_documents(spark), tokenizer_file("piece_bpe_32k.model")).collect()
    assert sorted((tuple(r)[:3] for r in got), key=str) == sorted(want, key=str)
    assert {r.doc_id for r in got if r.over_limit} == {2}
    assert token_counts.count_tokens(odd_documents(spark).limit(0), tokenizer_file("piece_bpe_32k.model")).count() == 0


def test_words_between_runs_of_spaces_are_counted_once(monkeypatch):
    random.seed(4)
    units = ["a", "word", "Élan,", "日本", "\n", "\t", "\u0000", "ﬁ", "🜚", "▁", " ", "  ", " " * 5, " " * 40]
    texts = ["", " ", "  ", "▁", "a ", " a", *("".join(random.choices(units, k=random.randint(1, 12))) for _ in range(5000))]
    counter = PieceCounter(tokenizer_file("piece_bpe_32k.model"))
    want = [len(ids) for ids in counter._model.encode(texts)]
    assert counter.count(pa.array(texts, pa.large_string())).tolist() == want

    met, whole = [], counter._whole
    monkeypatch.setattr(counter, "_whole", lambda new: met.extend(new) or whole(new))
    counter.count(pa.array([" one  two", "one   two  ", "two▁▁one  two"] * 9, pa.large_string()))
    assert len(met) == len(set(met)) and all(len(m.split()) <= 1 for m in met)
