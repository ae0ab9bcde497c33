"""Helpers for building small synthetic test corpora."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallymill.llm.documents import CORPUS_SCHEMAS
from tallymill.sources.tables import create_literal_df

SYLLABLES = {
    "north": "ka ri mo sta len vik dal or un sk".split(),
    "south": "ci ón lla do que ra ño es mi za".split(),
    "east": "да ни ко ст ра ве ли мо ть ый".split(),
}
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    *"row row_key key size rank number copies score group start bytes page slot kept".split(),
    *"fingerprint window document first label is_training term sketch shard _range".split(),
    "a.b",
)


def generate_text(seed, num_words=60, lang="north"):
    rng = random.Random(f"{seed} {lang}")
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]
    return " ".join(word + "." * (rng.random() < 0.1) for word in words)


def make_document(doc_id, text, lang="north", source="web"):
    return doc_id, text, lang, source, None if text is None else len(text)


def make_edge_case_documents():
    """Return rows with nulls in each column, blank and very long texts, and duplicate rows/IDs."""
    return [
        make_document(1, generate_text(1)),
        make_document(1, generate_text(1)),
        make_document(1, generate_text(2), source="books"),
        make_document(2, generate_text(1).replace(" ", " \t\n")),
        make_document(3, None),
        make_document(4, ""),
        make_document(5, " \t\r\n\x0b\x0c"),
        make_document(6, "one"),
        make_document(7, "Two WORDS", lang=None),
        make_document(
            8,
            "ÀB\u00a0c \U0001f600 \x00 \uffff e\u0301 \x1c <|endoftext|>",
            source=None,
        ),
        make_document(9, "12 + 34 = 46", source=""),
        make_document(None, generate_text(3, lang="south"), lang="south"),
        make_document(None, generate_text(1)),
        (None, None, None, None, None),
        make_document(-(2**63), generate_text(4, 250_000)),
        make_document(2**63 - 1, "x" * 100_000, source="books"),
    ]


def create_documents_df(spark, rows):
    return create_literal_df(spark, rows, CORPUS_SCHEMAS["documents"])


def with_conflicting_columns(df):
    extra_columns = [
        F.lit(f"own {name}").alias(name) for name in CONFLICTING_COLUMN_NAMES
    ]
    return df.select(
        "*", *extra_columns, F.create_map(F.lit("k"), F.lit(1)).alias("tags")
    )


def write_corpus(output_dir, **tables):
    for name, ddl in CORPUS_SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def split_words(text):
    """Lowercase ASCII letters and split on ASCII whitespace."""
    lowercased = re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lowercased)


def capture_physical_plans(spark, action):
    """Run ``action`` and return the physical plans of the SQL executions it triggers."""

    def get_recent_executions():
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        executions = spark._jsparkSession.sharedState().statusStore().executionsList()
        return [
            executions.apply(i)
            for i in range(max(executions.size() - 200, 0), executions.size())
        ]

    last_id = max(
        (execution.executionId() for execution in get_recent_executions()), default=-1
    )
    action()
    return [
        run.physicalPlanDescription()
        for run in get_recent_executions()
        if run.executionId() > last_id
    ]
