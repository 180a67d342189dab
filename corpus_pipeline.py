"""From raw documents to token files, in stages that each write their result.

A stage takes the documents that the stage before kept and returns what it keeps; the last
one returns the index of the token files. Every stage is stored as Parquet in the session's
shared folder and read again, so a lost executor never sets the pipeline back further than
the stage it was in.

All stages take null and empty texts, null ids, repeated rows and empty tables; the operator
that a stage calls says what becomes of them.
"""

from pyspark.sql import DataFrame, SparkSession

from fleetmetrics.llm import decontamination, mixing, simhash, token_files, toxicity
from fleetmetrics.sources.workdir import run_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that the classifier, fitted on the labels beside them, rejects."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return toxicity.drop_toxic_documents(docs, toxicity.fit_toxicity(docs, labels))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash.keep_first_documents(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that contain an item of the benchmark."""
    return decontamination.drop_leaking_documents(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and leave out documents until the sources have their target weights."""
    return mixing.mix_documents(docs)


def write_token_files(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the documents as token files and return a digest of each, read back from them."""
    return token_files.encode_and_read_back(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix_sources),
    ("token files", write_token_files),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir`` and return the last one's result."""
    folder = run_folder(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
