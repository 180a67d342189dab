"""What the text operators shuffle and hold."""

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from fleetmetrics.llm import byte_pairs, toxicity, vocabulary
from fleetmetrics.llm.vocabulary import tokenizer_file


def test_texts_without_a_label_are_left_out_before_the_shuffle(spark):
    docs = spark.range(20_000).withColumnRenamed("id", "doc_id")
    known = docs.filter(F.col("doc_id") % 10 == 0)
    kept = [row.doc_id for row in toxicity._probably_labelled(docs, known).collect()]
    assert {*range(0, 20_000, 10)} <= {*kept}
    assert len(kept) < 2_100


def test_documents_meet_their_labels_without_the_tables_of_a_join(spark):
    packed = spark.createDataFrame(
        [(1, "en", b"a"), (1, "en", b"b"), (2, "", b"c"), (3, "de", b"d"), (None, "de", b"e")], "doc_id long, lang string, words binary"
    )
    known = spark.createDataFrame([(1, 1), (2, 0), (4, 1)], "doc_id long, _label int")
    rows = toxicity._behind_labels(packed, known, shards=2, parts=1)
    assert "Join" not in rows._jdf.queryExecution().executedPlan().toString()
    found = rows.rdd.mapPartitions(toxicity._with_labels).collect()
    assert sorted(found) == [("", 0, 0, b"c"), ("en", 1, 0, b"a"), ("en", 1, 0, b"b")]


def test_a_task_that_fits_networks_needs_one_python_worker(spark):
    stored = spark.range(4).rdd
    learnt = toxicity._learnt(stored, [(toxicity.Network(), [])] * 3, {}, 1, 0)
    assert learnt.getNumPartitions() == 3 * stored.getNumPartitions()
    added = learnt.reduceByKey(lambda a, b: a, 3)
    assert added.toDebugString().decode().count(" PythonRDD[") == 2  # before the shuffle and behind it


def test_a_tokenizer_gets_few_texts_at_once(monkeypatch):
    """What it returns takes far more memory than the ids."""
    encoder = vocabulary.WordEncoder(tokenizer_file("word_bpe_49k.json"))
    whole, counts = encoder._each(["some plain words", "", "more"] * 10)
    tokenizer, given = encoder._tokenizer, []

    class Noting:
        def encode_batch_fast(self, texts, **options):
            given.append(len(texts))
            return tokenizer.encode_batch_fast(texts, **options)

    monkeypatch.setattr(vocabulary, "TEXTS_AT_ONCE", 7)
    encoder._tokenizer = Noting()
    ids, again = encoder._each(["some plain words", "", "more"] * 10)
    assert max(given) == 7 and sum(given) == 30
    assert ids.tolist() == whole.tolist() and again.tolist() == counts.tolist()


def test_scores_do_not_depend_on_the_texts_beside_them(monkeypatch):
    texts = ["", "one", "some plain words", "", "word " * 50, "the last one"]
    network = toxicity.Network()
    network.filters = [-abs(f) for f in network.filters]
    network.vectors = abs(network.vectors)
    network.biases = [b + 1 for b in network.biases]

    def logits(some):
        return network.logits(toxicity.Words.of(pa.array(some, pa.large_string())))

    alone = np.concatenate([logits([t]) for t in texts])
    assert np.allclose(logits(texts), alone, atol=1e-5)
    monkeypatch.setattr(toxicity, "SLID_WORDS", 8)
    assert np.allclose(logits(texts), alone, atol=1e-5)


def test_an_encoder_forgets_words_beyond_its_bound(monkeypatch):
    monkeypatch.setattr(byte_pairs, "REMEMBERED", 10_000)
    codec = byte_pairs.BytePairCodec(tokenizer_file("word_bpe_49k.json"))
    for n in range(20):
        codec.encode(pa.array([" ".join(f"word{k}" for k in range(100 * n, 100 * n + 100))], pa.large_string()))
    assert len(codec._memo.starts) < 1_000


def test_a_writer_of_token_files_forgets_words_beyond_its_bound(monkeypatch):
    monkeypatch.setattr(vocabulary, "ENCODED_BYTES", 10_000)
    encoder = vocabulary.WordEncoder(tokenizer_file("word_bpe_49k.json"))
    for n in range(20):
        encoder.encode(pa.array([" ".join(f"word{k}" for k in range(100 * n, 100 * n + 100))], pa.large_string()))
    assert len(encoder._memo.starts) < 1_000
