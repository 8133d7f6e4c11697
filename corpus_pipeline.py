"""Build packed training sequences from raw documents: toxicity filtering, exact/near/substring deduplication, packing.

Each stage takes the session, the previous stage's output, and the input table directory. All stages except the last
preserve every input column, regardless of its name. Empty input produces empty output.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailgauge.llm import queries
from mailgauge.llm.exact_dedup import exact_duplicates
from mailgauge.llm.frames import column
from mailgauge.llm.packing import assemble_sequences, pack_sequences
from mailgauge.llm.selection import deduplicate_rows
from mailgauge.llm.simhash import simhash_duplicates
from mailgauge.llm.substring_dedup import remove_repeated_passages
from mailgauge.scratch import materialize
from mailgauge.session import create_session


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a model trained on the labelled documents in ``sf_dir``.

    Each row is scored on its full text only. Null and empty texts are kept, as are duplicate rows and rows with a
    null id if their text is not toxic.
    """
    return docs.filter(
        queries.train_toxicity_model(spark, sf_dir).score("text") < queries.TOXIC_FROM
    )


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping the largest id. Null text is treated as empty, and null ids rank last."""
    return deduplicate_rows(docs, partial(exact_duplicates, keep=queries.COPY_TO_KEEP))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near duplicates, keeping one copy of the document with the smallest id in each SimHash group.

    Texts with no words form one group, and null ids rank last. Distinct texts tied for the smallest id are all kept.
    """
    find_duplicates = partial(
        simhash_duplicates, shingle=queries.SHINGLE_WORDS, radius=queries.DIFFERING_BITS
    )
    return deduplicate_rows(docs, find_duplicates)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that also occur in a document with a smaller id, and drop documents with all words removed.

    ``n_chars`` is recomputed. Rows with nothing to remove, such as those with a null text or id, are unchanged.
    """
    passthrough = F.struct(
        *[
            (F.lit("") if name == "text" else column(name)).alias(name)
            for name in docs.columns
        ]
    )
    input_df = docs.select("doc_id", "text", passthrough.alias("rest"))
    deduped_df = remove_repeated_passages(
        input_df, queries.PASSAGE_WORDS, carry=["rest"]
    )
    record = F.col("rest").withField("text", F.col("kept_text"))
    if "n_chars" in docs.columns:
        n_chars = F.length("kept_text").cast(docs.schema["n_chars"].dataType)
        record = record.withField(
            "n_chars",
            F.when(F.col("n_removed") > 0, n_chars).otherwise(F.col("rest.n_chars")),
        )
    return (
        deduped_df.filter("n_removed = 0 OR n_removed < n_words")
        .select(record.alias("whole"))
        .select("whole.*")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its packed token ``ids`` and its position in a sequence.

    A null or empty text becomes a single-token chunk, long texts are split, and duplicate rows are each packed.
    """
    return pack_sequences(
        queries.build_training_pieces(docs),
        queries.SEQUENCE_TOKENS,
        ["doc_id", "piece"],
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("simhash_dedup", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output to shared storage."""
    docs = queries.read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn a folder's documents into packed training sequences."
    )
    parser.add_argument(
        "tables", help="the folder of documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the sequences, as Parquet")
    args = parser.parse_args()
    assemble_sequences(run(create_session(), args.tables)).write.parquet(args.output)


if __name__ == "__main__":
    main()
