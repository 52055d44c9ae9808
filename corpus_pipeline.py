"""Five-stage pipeline that turns a raw corpus into packed training sequences.

Each stage takes the Spark session, the output of the previous stage, and the directory of the
corpus tables. All stages but the last preserve the document schema, including extra columns.

Null and empty texts pass every filter and become a single end-of-document token. Rows with null or
duplicate IDs are evaluated by their text, and identical rows are deduplicated like any others.
Texts are never truncated. An empty corpus produces an empty result.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm import packing
from larder.llm.corpus import read_documents, read_table
from larder.llm.decontamination import BenchmarkIndex
from larder.llm.interim import materialise, write_table
from larder.llm.jaccard_join import JaccardJoin
from larder.llm.pii.detector import PiiDetector
from larder.llm.pii.examples import generate_synthetic_examples
from larder.llm.queries import SEQUENCE_TOKENS, TOKENIZER, TOXIC_SCORE, toxicity_model
from larder.llm.tokenization import resolve_tokenizer_path
from larder.session import start_session


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the corpus labels."""
    return toxicity_model(spark, sf_dir).remove_toxic(docs, TOXIC_SCORE)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents whose five-word shingles have a Jaccard similarity of at least 0.8."""
    return JaccardJoin(threshold=0.8, n=5).deduplicate(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a word 10-gram from the benchmark, or an entire shorter item."""
    return BenchmarkIndex(
        read_table(spark, sf_dir, "benchmark"), n=10
    ).remove_documents(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII and credentials with placeholders for their entity type."""
    return PiiDetector.fit(generate_synthetic_examples(spark)).redact(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Chunk and pack documents, returning token `ids`, checksum, sequence and offset per chunk."""
    chunks = packing.chunk_documents(
        docs, resolve_tokenizer_path(TOKENIZER), 0, SEQUENCE_TOKENS
    )
    return packing.pack_chunks(
        chunks.withColumn("ids_crc32", F.crc32("ids")), SEQUENCE_TOKENS
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus documents, materialising each stage's output as Parquet."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline on a corpus and write one row per training sequence."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "corpus", help="folder of the tables documents, labels and benchmark"
    )
    parser.add_argument("sequences", help="new folder for the sequences, as Parquet")
    options = parser.parse_args()
    chunks = run(start_session("corpus pipeline"), options.corpus)
    write_table(packing.assemble_sequences(chunks), options.sequences)


if __name__ == "__main__":
    main()
