"""Queries that run each operator with production settings on the tables in one folder.

The folder contains `documents`, `embeddings`, `pages`, `benchmark`, `labels` and `conversations`, each stored as
`<name>.parquet`.
"""

import hashlib
import os
from collections.abc import Callable
from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ludolake.llm.chat_format import digest_pieces, format_chats, read_back
from ludolake.llm.decontamination import find_contamination
from ludolake.llm.embedding_dedup import dedupe_embeddings
from ludolake.llm.fixity import audit_folders
from ludolake.llm.jaccard_join import jaccard_join
from ludolake.llm.line_dedup import dedupe_lines
from ludolake.llm.packing import pack_pieces
from ludolake.llm.ranked_search import rank_documents
from ludolake.llm.substring_dedup import dedupe_substrings
from ludolake.llm.token_counts import count_tokens
from ludolake.llm.token_pieces import tokenize_into_pieces
from ludolake.llm.toxicity import fit_toxicity
from ludolake.llm.url_filter import Rule, filter_urls
from ludolake.llm.vector_codes import fit_codebooks
from ludolake.llm.warc import archive_pages, read_archives, write_archives
from ludolake.operators.skew import join_to_many, lookup_join
from ludolake.runtime import make_scratch_path, materialize_as_parquet

SEQUENCE_TOKENS = 4096
EOD_TOKEN_ID = 1
PACKING_TOKENIZER = "word_bpe_49k.json"
COUNTING_TOKENIZER = "piece_bpe_32k.model"
DUPLICATE_COSINE_THRESHOLD = 0.93
TOXICITY_THRESHOLD = 0.3
CAPTURED_AT = datetime(2023, 1, 1, tzinfo=UTC)
ARCHIVE_BYTES = 2**20
URL_RULES = (
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)

# A page's URL path ends with the ID of its document.
_URL_DOC_ID_PATTERN = r"^[^?#]*/([0-9]+)(?:\.html|/)?(?:[?#]|$)"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table `name` from `folder`."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _resolve_tokenizer_path(name: str, tokenizer_dir: str | None) -> Path:
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def is_held_out() -> Column:
    """Return a predicate for the 25% of documents held out from training for model evaluation."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def classify_toxicity(
    docs: DataFrame, labelled_docs: DataFrame, labels: DataFrame
) -> DataFrame:
    """Train on the labels that are not held out and return `doc_id`, `held_out`, `score` and `predicted` for `docs`."""
    scores = fit_toxicity(labelled_docs, labels.filter(~is_held_out())).score(docs)
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    return scores.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def build_sequence_pieces(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents into pieces for sequence packing and add a checksum of each piece's token IDs."""
    pieces = tokenize_into_pieces(
        docs,
        _resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir),
        SEQUENCE_TOKENS,
        EOD_TOKEN_ID,
    )
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Find near-duplicate embeddings within each label and return each vector's links, component and kept flag."""
    return dedupe_embeddings(
        read_table(spark, folder, "embeddings"),
        DUPLICATE_COSINE_THRESHOLD,
        within="label",
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines within edit distance 2 of an earlier line and return each document's text and removal counts."""
    return dedupe_lines(
        read_table(spark, folder, "documents").select("doc_id", "text")
    ).select(
        "doc.doc_id",
        "n_lines",
        (F.col("n_exact") + F.col("n_near")).alias("n_removed"),
        "n_near",
        "doc.text",
    )


def packed_sequences(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack document pieces into 4,096-token training sequences and return each piece's position."""
    pieces = build_sequence_pieces(
        read_table(spark, folder, "documents"), tokenizer_dir
    )
    return pack_pieces(pieces.drop("ids"), SEQUENCE_TOKENS)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matching benchmark items."""
    contamination = find_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


def token_counts(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document and flag documents that exceed the training sequence length."""
    counts = count_tokens(
        read_table(spark, folder, "documents"),
        _resolve_tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir),
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > SEQUENCE_TOKENS)


def deduplicated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words covered by 13-grams from earlier documents and hash the remaining text."""
    deduplicated = dedupe_substrings(read_table(spark, folder, "documents"))
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity probability and predicted label."""
    docs = read_table(spark, folder, "documents")
    return classify_toxicity(docs, docs, read_table(spark, folder, "labels"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page's URL. A page is labelled bad if its document is toxic or low quality."""
    is_bad = F.greatest(F.col("toxic") == 1, F.col("quality") == 0)
    labels = (
        read_table(spark, folder, "labels")
        .groupBy("doc_id")
        .agg(F.max(is_bad).alias("is_bad"))
    )
    doc_id = (
        F.regexp_extract("url", _URL_DOC_ID_PATTERN, 1).try_cast("long").alias("doc_id")
    )
    pages = read_table(spark, folder, "pages").select("page_id", "url", doc_id)
    return filter_urls(
        lookup_join(pages, labels, "doc_id", spread_by=["page_id"]), URL_RULES
    )


def mirror_audit(
    spark: SparkSession,
    folder: str,
    transfer: Callable[[DataFrame], DataFrame] = lambda archives: archives,
) -> DataFrame:
    """Write every page into WARC files, `transfer` them to a mirror, and audit the two replicas against each other."""
    root = make_scratch_path(spark, "replicas")
    write_archives(
        archive_pages(read_table(spark, folder, "pages"), CAPTURED_AT, ARCHIVE_BYTES),
        f"{root}/primary",
    )
    write_archives(transfer(read_archives(spark, f"{root}/primary")), f"{root}/mirror")
    return audit_folders(
        spark, {name: f"{root}/{name}" for name in ("primary", "mirror")}
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's cluster and link count, using a Jaccard threshold of 0.8 on five-word shingles."""
    return jaccard_join(read_table(spark, folder, "documents"))


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's 8-byte code and quantization error, its label's total error, and the codebook digest."""
    vectors = read_table(spark, folder, "embeddings")
    codebooks = fit_codebooks(vectors)
    # Wrap the label in a struct to make the join key null-safe.
    encoded = materialize_as_parquet(
        codebooks.encode(vectors, keep=["label"]), "codes"
    ).withColumn("label", F.struct("label"))
    label_totals = encoded.groupBy("label").agg(
        F.try_sum("error").alias("label_error"), F.count("*").alias("vectors")
    )
    digest = hashlib.sha256(
        ",".join(map(str, codebooks.entries.ravel())).encode()
    ).hexdigest()
    return join_to_many(
        label_totals, encoded, "label", ["vec_id"], counted_in="vectors"
    ).select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(digest).alias("codebooks_sha256"),
        "is_clipped",
    )


def compute_chat_digests(turns: DataFrame) -> DataFrame:
    """Format and re-parse each conversation, then return its sizes, digests and number of turn-order violations."""
    serialized_turns = F.transform(
        "turns", lambda turn: F.concat(turn.role, F.lit("\n"), turn.text, F.lit("\n"))
    )
    hash_columns = {
        "turns_sha256": F.array_join(serialized_turns, ""),
        "loss_sha256": F.col("loss_text"),
    }
    sum_columns = {
        "n_turns": F.size("turns"),
        "loss_chars": F.length("loss_text"),
        "formatted_chars": F.length("text"),
        "n_faults": F.size("faults"),
    }
    return digest_pieces(
        read_back(format_chats(turns)), hash_columns, sum_columns
    ).select(
        "conv_id",
        "n_turns",
        "turns_sha256",
        "loss_chars",
        "loss_sha256",
        "formatted_chars",
        "n_faults",
    )


def formatted_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Run `compute_chat_digests` on all conversations."""
    return compute_chat_digests(read_table(spark, folder, "conversations"))


def benchmark_rankings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 50 documents for each benchmark item by BM25 score."""
    return rank_documents(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
