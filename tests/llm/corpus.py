"""Small synthetic corpora for tests."""

from random import Random

from pyspark.sql.functions import lit

# Names that the operators use for their own intermediate and output columns.
COLLIDING_COLUMN_NAMES = """row_key key document data bytes size slot page block ids spans kept level stratum
    signals component shard n_tokens payload record_id blocks labels text_sha256 n_words""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two  WORDS\n",
    "a\x00b c\x1fd e f   g\u0085 h",
    "É é İ ı ẞ ß ΟΔΟΣ é ﬁ Ⅷ ２０２４ 漢字 かな 한글 हिन्दी 😀👍🏽",
    "it's   they'RE we'll\n\n\n  1234567 3.14 <|endoftext|> x<|startoftext|>y <|ENDOFTEXT|> ",
]


def prose(seed, num_words):
    """Generate a reproducible string of random words."""
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzé", k=rng.randint(2, 8)))
        for _ in range(num_words)
    )


def documents(spark, rows, schema="doc_id long, text string"):
    """Build a three-partition DataFrame with extra columns to expose column name collisions."""
    df = spark.createDataFrame(spark.sparkContext.parallelize(list(rows), 3), schema)
    extra_columns = (name for name in COLLIDING_COLUMN_NAMES if name not in df.columns)
    return df.withColumns(dict.fromkeys(extra_columns, lit("extra")))


def with_edge_case_ids(texts):
    """Assign IDs to texts, then add null IDs, a duplicate row and a duplicate ID with different text."""
    rows = list(enumerate(texts))
    return [
        *rows,
        (None, rows[-1][1]),
        (None, None),
        rows[-2],
        (rows[-1][0], "another text"),
    ]
