"""Queries that run each corpus operator with its production settings on a directory of Parquet tables.

The directory contains ``documents`` (doc_id, text), ``labels`` (doc_id, toxic), ``pages`` (page_id, url, html) and
``embeddings`` (vec_id, embedding, label). Large outputs are reported as digests.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mailgauge.llm.byte_bpe import decode_ids, encode_texts
from mailgauge.llm.embedding_dedup import CollisionSearch, find_embedding_duplicates
from mailgauge.llm.exact_dedup import exact_duplicates
from mailgauge.llm.html_extraction import main_text
from mailgauge.llm.packing import pack_sequences
from mailgauge.llm.simhash import simhash_duplicates
from mailgauge.llm.substring_dedup import remove_repeated_passages
from mailgauge.llm.suffix_dedup import remove_repeated_bytes
from mailgauge.llm.token_ids import resolve_vocabulary_path
from mailgauge.llm.token_pieces import encode_token_pieces
from mailgauge.llm.toxicity import ToxicityModel, fit_toxicity
from mailgauge.llm.url_filter import classify_urls, create_rule_table
from mailgauge.sources.tables import STRICT_OPTIONS

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8 << 20

SEQUENCE_TOKENS, END_OF_DOCUMENT = 2048, 0
PASSAGE_WORDS, REPEAT_BYTES = 13, 100
COPY_TO_KEEP = "largest"
SHINGLE_WORDS, DIFFERING_BITS = 3, 3
MIN_COSINE = 0.93
TOXIC_FROM = 0.5
URL_RULES = [
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
]


def read(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """Read a Parquet table, setting an Arrow batch size limit suitable for text if the session has none."""
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)
    return spark.read.options(**STRICT_OPTIONS).parquet(f"{tables}/{name}.parquet")


def is_held_out() -> Column:
    """Return a predicate selecting the 20% of documents held out for model evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def train_toxicity_model(spark: SparkSession, tables: str) -> ToxicityModel:
    """Fit the toxicity model on the training split. Negative labels are only used to estimate the class prior."""
    labels_df = read(spark, tables, "labels").filter(~is_held_out())
    (prior,) = labels_df.agg(F.avg((F.col("toxic") == 1).cast("int"))).first()
    positives_df = labels_df.filter("toxic = 1").select("doc_id")
    return fit_toxicity(
        read(spark, tables, "documents").filter(~is_held_out()),
        positives_df,
        prior or 0.0,
    )


def build_training_pieces(docs_df: DataFrame) -> DataFrame:
    """Tokenize documents into pieces that fit in a sequence, adding a checksum of each piece's token ids."""
    pieces_df = encode_token_pieces(
        docs_df,
        resolve_vocabulary_path("word_bpe_49k.json"),
        SEQUENCE_TOKENS,
        END_OF_DOCUMENT,
        by_word=True,
    )
    return pieces_df.withColumn("ids_crc32", F.crc32("ids"))


def best_fit_packing(spark: SparkSession, tables: str) -> DataFrame:
    """Assign a sequence and offset to every piece of every document."""
    pieces_df = build_training_pieces(read(spark, tables, "documents")).drop("ids")
    return pack_sequences(pieces_df, SEQUENCE_TOKENS, ["doc_id", "piece"])


def substring_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """Remove passages found in earlier documents, returning word counts and a digest of the remaining words."""
    deduped_df = remove_repeated_passages(
        read(spark, tables, "documents"), PASSAGE_WORDS
    )
    normalized_text = F.trim(
        F.regexp_replace(
            F.coalesce("kept_text", F.lit("")), r"[ \t-\r]{2,}|[\t-\r]", " "
        )
    )
    return deduped_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def html_extraction(spark: SparkSession, tables: str) -> DataFrame:
    """Extract the main text of every page."""
    pages_df = read(spark, tables, "pages").select(
        "page_id", "url", main_text("html").alias("text")
    )
    return pages_df.withColumn("n_chars", F.length("text").cast("long"))


def byte_bpe_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded bytes."""
    ranks_path = resolve_vocabulary_path("byte_bpe_multi_50k.tiktoken")
    summary_columns = {
        "n_tokens": F.expr("octet_length(ids) DIV 4"),
        "ids_sha256": F.sha2("ids", 256),
    }
    encoded_df = encode_texts(read(spark, tables, "documents"), ranks_path).withColumns(
        summary_columns
    )
    decoded_df = decode_ids(encoded_df, ranks_path, carry=list(summary_columns))
    return decoded_df.select(
        "doc_id", *summary_columns, F.sha2("decoded", 256).alias("decoded_sha256")
    )


def embedding_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """Cluster near-duplicate embeddings within each label."""
    return find_embedding_duplicates(
        read(spark, tables, "embeddings"),
        CollisionSearch(MIN_COSINE),
        label_column="label",
    )


def exact_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """Group exact duplicates and report which copy is kept for each document."""
    docs_df = read(spark, tables, "documents").withColumn(
        "text_sha256", F.sha2(F.coalesce("text", F.lit("")), 256)
    )
    flagged_df = exact_duplicates(docs_df, COPY_TO_KEEP, carry=["text_sha256"])
    return flagged_df.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def suffix_array_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """Remove byte strings that also start at an earlier position, returning counts and a digest of the remainder."""
    deduped_df = remove_repeated_bytes(read(spark, tables, "documents"), REPEAT_BYTES)
    n_spans = F.size("spans").cast("long").alias("n_spans")
    digest = F.sha2("kept_bytes", 256).alias("kept_sha256")
    return deduped_df.select("doc_id", "n_bytes", "n_removed", n_spans, digest)


def simhash_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate cluster."""
    clusters_df = simhash_duplicates(
        read(spark, tables, "documents"), SHINGLE_WORDS, DIFFERING_BITS
    )
    return clusters_df.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def url_filter(spark: SparkSession, tables: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked. URLs that match no rule are allowed."""
    return classify_urls(
        read(spark, tables, "pages"), create_rule_table(spark, URL_RULES)
    )


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Score each document for toxicity and flag whether it was held out from training."""
    score = train_toxicity_model(spark, tables).score("text").alias("score")
    scored_df = read(spark, tables, "documents").select(
        "doc_id", is_held_out().alias("held_out"), score
    )
    return scored_df.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))
