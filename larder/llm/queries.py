"""Queries that run each operator on a full corpus table with production settings.

Large outputs, such as token ids and rewritten texts, are reported as digests.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm import chat, embedding_dedup, packing, substring_dedup, token_files
from larder.llm.corpus import read_documents, read_table
from larder.llm.decontamination import BenchmarkIndex
from larder.llm.jaccard_join import JaccardJoin
from larder.llm.language import LanguageModel
from larder.llm.pii.detector import PiiDetector
from larder.llm.pii.examples import generate_synthetic_examples
from larder.llm.tokenization import resolve_tokenizer_path
from larder.llm.toxicity import ToxicityModel
from larder.sources.scratch import create_temp_path

TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048
TOXIC_SCORE = 0.7


def in_fold(n_folds: int, fold: int) -> Column:
    """Check if a document is in `fold`, using the CRC-32 of its id string. Null ids have no fold."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    ).eqNullSafe(fold)


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the corpus labels, holding out a third for evaluation."""
    labels = read_table(spark, data_dir, "labels").filter(~in_fold(3, 1))
    return ToxicityModel.fit(read_documents(spark, data_dir), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether it was held out from training."""
    score = toxicity_model(spark, data_dir).score("text")
    return (
        read_documents(spark, data_dir)
        .select("doc_id", in_fold(3, 1).alias("held_out"), score.alias("score"))
        .withColumn("predicted", (F.col("score") >= TOXIC_SCORE).cast("int"))
    )


def language_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and other-language segments; a quarter is held out."""
    documents = read_documents(spark, data_dir)
    predictions_df = LanguageModel.fit(documents.filter(~in_fold(4, 2))).identify(
        documents
    )
    return predictions_df.select(
        "doc_id", in_fold(4, 2).alias("held_out"), "lang_pred", "score", "segments"
    )


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every conversation from each participant's perspective, with its loss mask."""
    return chat.rotate_perspectives(read_table(spark, data_dir, "conversations"))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's links at cosine similarity >= 0.95 and its connected component."""
    return embedding_dedup.link_similar_embeddings(
        read_table(spark, data_dir, "embeddings"), threshold=0.95
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 200-byte substrings that occur more than once and summarise each document's result."""
    return substring_dedup.remove_repeated_substrings(
        read_documents(spark, data_dir), width=200
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's links and cluster at Jaccard similarity >= 0.8 on 5-word shingles."""
    return JaccardJoin(threshold=0.8, n=5).link(read_documents(spark, data_dir))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per document how many words are covered by benchmark 10-grams and which items match."""
    report = BenchmarkIndex(read_table(spark, data_dir, "benchmark"), n=10).report(
        read_documents(spark, data_dir)
    )
    item_list = F.array_join(F.sort_array(F.col("item_ids").cast("array<string>")), ",")
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(item_list, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all PII spans per document, plus counts and a digest of the `certain` spans."""
    spans_df = PiiDetector.fit(generate_synthetic_examples(spark)).find(
        read_documents(spark, data_dir)
    )

    def count_spans(kind: str) -> Column:
        matches = F.filter("base.kind", lambda span_kind: span_kind == kind)
        return F.size(matches).cast("bigint").alias(f"n_{kind}")

    def serialise_spans(spans_col: str) -> Column:
        entries = F.transform(
            spans_col,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(entries, ",")

    return spans_df.withColumn(
        "base", F.filter("spans", lambda span: span["certain"])
    ).select(
        "doc_id",
        *map(count_spans, ("email", "ip", "card", "phone")),
        F.sha2(serialise_spans("base"), 256).alias("base_sha256"),
        serialise_spans("spans").alias("spans"),
    )


def huffman_token_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as Huffman-coded token files, then read back and checksum each document."""
    path = out_dir or create_temp_path(spark)
    tokenizer_path = resolve_tokenizer_path(TOKENIZER, tokenizer_dir)
    token_files.write_token_files(
        read_documents(spark, data_dir), path, tokenizer_path, end_id=2
    )
    decoded_df = token_files.read_token_files(spark, path)
    return decoded_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def best_fit_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the placement of every document chunk in sequences of at most 2048 tokens."""
    tokenizer_path = resolve_tokenizer_path(TOKENIZER, tokenizer_dir)
    chunks = packing.chunk_documents(
        read_documents(spark, data_dir), tokenizer_path, 0, SEQUENCE_TOKENS
    )
    return packing.pack_chunks(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )
