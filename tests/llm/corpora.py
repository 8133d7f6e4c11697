"""Small synthetic corpora for tests."""

import random

from pyspark.sql import functions as F

# Column names that the operators use internally.
COLLIDING_COLUMNS = "id row key whole shard digest kept keep_id rank spans n_words score ids length offset token _salt".split()


def random_text(seed, num_words):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdeéfgh", k=rng.randint(2, 7))) for _ in range(num_words)
    )


def make_df_with_collisions(spark, rows, schema="doc_id long, text string"):
    """Create a DataFrame with an extra column for each name in ``COLLIDING_COLUMNS``."""
    return spark.createDataFrame(rows, schema).withColumns(
        {name: F.lit(name) for name in COLLIDING_COLUMNS}
    )


def make_edge_case_documents(long_text_words=30_000):
    """Return documents covering null, empty, blank, long and repetitive text, duplicate rows and IDs, and null IDs."""
    passage = random_text("passage", 60)
    long_text = random_text("long", long_text_words)
    return [
        (1, None),
        (2, ""),
        (3, " \t\n"),
        (4, "one"),
        (-5, f"{random_text(5, 20)} {passage}"),
        (6, f"{passage}\n\n{random_text(6, 20)}\x0b日本語\u00a0🙂\x00 "),
        (7, random_text(7, 40)),
        (7, random_text(7, 40)),
        (8, random_text(8, 40)),
        (8, f"{random_text(8, 40)} and more"),
        (None, passage),
        (None, random_text(9, 40)),
        (9, random_text(9, 40)),
        (10, long_text),
        (2**62, f"{long_text} {passage}"),
        (11, "again " * 3000),
        (12, "again " * 2000),
        (13, "x" * 20_000),
        (None, None),
    ]


def make_overlapping_documents(seed, num_docs=120):
    """Generate small-vocabulary documents that copy spans from each other, producing arbitrarily overlapping duplicates."""
    rng, word_lists = random.Random(seed), []
    for _ in range(num_docs):
        words = []
        for _ in range(rng.randint(0, 4)):
            source = (
                rng.choice(word_lists)
                if word_lists and rng.random() < 0.6
                else rng.choices(["a", "b", "é", "dd"], k=40)
            )
            start = rng.randint(0, len(source))
            words += source[start : start + rng.randint(1, 40)]
        word_lists.append(words)
    ids = rng.sample(range(1000), num_docs)
    return [
        (doc_id, "".join(word + rng.choice("     \n") for word in words))
        for doc_id, words in zip(ids, word_lists)
    ]


def get_executed_plan(df):
    """Collect the DataFrame and return its final physical plan as a string."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
