"""Small, fully synthetic corpora for the tests."""

import random
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinweir.llm.tables import TABLE_SCHEMAS
from tests.builders import make_arrow_table

DOCS_SCHEMA = "doc_id bigint, text string"
LABELS_SCHEMA = "doc_id bigint, label int"
TOXIC_WORDS = ["grobnik", "zlurg", "vexlout", "snarf"]

# Output and intermediate column names used by the operators, plus some that need quoting.
CONFLICTING_COLUMNS = (
    *(
        "row",
        "row_key",
        "result",
        "number",
        "count",
        "label",
        "shard",
        "batch",
        "found",
        "token",
        "won",
        "language",
    ),
    *(
        "SCORE",
        "strength",
        "passages",
        "fingerprint",
        "component_id",
        "keep_id",
        "kept",
        "text_sha256",
        "n_tokens",
    ),
    *(
        "lang_pred",
        "host",
        "rule",
        "verdict",
        "piece",
        "length",
        "offset",
        "rank",
        "query_id",
        "a.b",
        "a `b`",
    ),
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "One  two",
    "ONE two\nthree",
    "no\xa0break\u2003or\x1cseparator\x85here\x00",
    "ÉCOLE École école e\u0301cole İstanbul ΟΔΟΣ Straße ǅ ſ K",
    "it's THEY'RE we'll 'd ''s x'tra",
    "3.14 ²½ 1,000 ٣ Ⅷ",
    "漢字かな交じり文、한국어 👩‍👩‍👧 \U00010d50\U000323b0",
    "<|endoftext|>a<|startoftext|> <|ENDOFTEXT|> <|endof",
    "!!! ... ???",
    "a" * 3000,
    "ab" * 2000 + " tail",
]


def make_vocabulary(syllables: str, size: int = 400, seed: int = 0) -> list[str]:
    """Generate random words, each made of one to three of the space-separated ``syllables``."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 3)))
        for _ in range(size)
    ]


PLAIN_WORDS = make_vocabulary("ta ne ri so mu la ke pi do an er")


def prose(pick: random.Random, size: int, words: list[str] = PLAIN_WORDS) -> str:
    """Generate ``size`` random words grouped into sentences."""
    sentences = (
        pick.choices(words, k=min(9, size - offset)) for offset in range(0, size, 9)
    )
    return " ".join(" ".join(sentence).capitalize() + "." for sentence in sentences)


def junk(pick: random.Random, size: int) -> str:
    """Generate about ``size`` words of low-quality text: all caps, repetitive or symbol-heavy."""
    words = pick.choices(PLAIN_WORDS, k=size)
    return pick.choice(
        [
            "!! ".join(words).upper(),
            " ".join(sorted(words[:3] * (size // 3))),
            "### ".join(words),
        ]
    )


def rant(pick: random.Random, size: int) -> str:
    """Generate prose with a few ``TOXIC_WORDS`` inserted at random positions."""
    words = prose(pick, size).split()
    for toxic_word in pick.choices(TOXIC_WORDS, k=pick.randint(2, 5)):
        words.insert(pick.randrange(len(words)), toxic_word)
    return " ".join(words)


def make_edge_case_rows() -> list[tuple]:
    """Build rows covering edge-case texts, a very long text, duplicate rows, a duplicate ID and null IDs."""
    rng = random.Random(1)
    rows = list(enumerate([*EDGE_CASE_TEXTS, prose(rng, 70_000)], 1000))
    return [
        *rows,
        rows[3],
        rows[3],
        (rows[4][0], prose(rng, 30)),
        (None, prose(rng, 30)),
        (None, None),
        (-5, "one"),
    ]


def make_labelled_corpus(size: int) -> tuple[list[tuple], list[tuple]]:
    """Build ``documents`` and ``labels`` rows with one low-quality and one toxic document in every eight."""
    rng = random.Random(2)
    generators = [(junk, rant, *[prose] * 6)[doc_id % 8] for doc_id in range(size)]
    documents = [
        (i, gen(rng, rng.randint(60, 300)), rng.choice(["aa", "bb"]), "hot")
        for i, gen in enumerate(generators)
    ]
    return documents, [
        (i, int(gen is not junk), int(gen is rant)) for i, gen in enumerate(generators)
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMNS))


def write_corpus(output_dir: Path, **rows_by_table: list) -> str:
    """Write all corpus tables as Parquet; omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, rows_by_table.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def stored(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a Parquet table as row tuples, without Spark."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return list(zip(*(column.to_pylist() for column in table.columns)))
